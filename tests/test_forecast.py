"""Known answers for the yearly forecasts, on small salary tables built here."""

import itertools

import pytest

from laborlens.operators import forecast

SCHEMA = "work_year int, salary_in_usd bigint, experience_level string"


def _table(spark, means, level="SE", copies=1):
    rows = [(y, m, level) for y, m in means.items() for _ in range(copies)]
    rows.append((min(means), None, level))  # a NULL salary is ignored
    return spark.createDataFrame(rows, SCHEMA)


SERIES = {2020: 100, 2021: 101, 2022: 104, 2023: 109, 2024: 116, 2025: 125}


def _by_year(df):
    return {r["work_year"]: r for r in df.collect()}


def test_linear_forecast_example(spark):
    out = _by_year(forecast.linear_forecast(_table(spark, SERIES, copies=3)))
    assert sorted(out) == list(range(2020, 2028))
    assert out[2026]["predicted"] == pytest.approx(126.6667, abs=1e-4)
    assert out[2027]["predicted"] == pytest.approx(131.6667, abs=1e-4)
    assert out[2026]["actual"] is None and out[2026]["is_forecast"]
    assert out[2020]["actual"] == 100 and not out[2020]["is_forecast"]
    assert {round(r["r2"], 4) for r in out.values()} == {0.9214}


def test_quadratic_forecast_example(spark):
    out = _by_year(forecast.quadratic_forecast(_table(spark, SERIES)))
    assert out[2026]["predicted"] == pytest.approx(136, abs=1e-6)
    assert out[2027]["predicted"] == pytest.approx(149, abs=1e-6)
    assert out[2023]["predicted"] == pytest.approx(109, abs=1e-6)
    assert out[2020]["r2"] == pytest.approx(1.0, abs=1e-9)


def test_short_and_constant_series(spark):
    one = _by_year(forecast.linear_forecast(_table(spark, {2024: 5})))
    assert one[2024]["predicted"] is None and one[2024]["r2"] is None
    assert sorted(one) == [2024, 2025, 2026]
    flat = _by_year(forecast.linear_forecast(_table(spark, {2020: 7, 2021: 7, 2022: 7})))
    assert flat[2023]["predicted"] == pytest.approx(7) and flat[2023]["r2"] is None
    two = _by_year(forecast.quadratic_forecast(_table(spark, {2020: 1, 2021: 2})))
    assert two[2022]["predicted"] is None


def test_naive_forecast(spark):
    out = _by_year(forecast.naive_forecast(_table(spark, {2020: 10, 2022: 30, 2023: 20})))
    assert out[2020]["predicted"] is None
    assert out[2022]["predicted"] == 10 and out[2023]["predicted"] == 30
    assert out[2024]["predicted"] == 20 and out[2025]["predicted"] == 20


def test_forecast_by_level_keeps_levels_with_two_years(spark):
    df = _table(spark, {2020: 10, 2021: 20}, "EN").unionByName(_table(spark, {2021: 5}, "MI")) \
        .unionByName(_table(spark, {2020: 1, 2021: 2}, "se"))
    out = forecast.forecast_by_level(df).collect()
    assert {r["experience_level"] for r in out} == {"EN"}
    en = {r["work_year"]: r["predicted"] for r in out}
    assert en[2022] == pytest.approx(30)


def _holt(ys):
    """Brute-force Holt grid search, written plainly."""
    best = None
    for ia, ic in itertools.product(range(1, 10), range(1, 10)):
        a, c = ia / 10.0, ic / 10.0
        level, trend, sse, preds = ys[0], ys[1] - ys[0], 0.0, [None]
        for t in range(2, len(ys) + 1):
            pred = level + trend
            preds.append(pred)
            if t >= 3:
                sse += (ys[t - 1] - pred) ** 2
            new_level = a * ys[t - 1] + (1 - a) * pred
            trend = c * (new_level - level) + (1 - c) * trend
            level = new_level
        if best is None or sse < best[0]:
            best = (sse, a, c, preds, level, trend)
    return best


def test_smoothing_matches_brute_force(spark):
    ys = {2019: 50, 2020: 55, 2021: 53, 2022: 61, 2023: 70, 2024: 68, 2025: 80}
    df = _table(spark, ys, "EX")
    out = forecast.smoothing_forecast(df).collect()
    sse, a, c, preds, level, trend = _holt([float(v) for v in ys.values()])
    for series in ("ALL", "EX"):
        rows = {r["work_year"]: r for r in out if r["series"] == series}
        assert sorted(rows) == list(range(2019, 2028))
        assert {(r["alpha"], r["beta"]) for r in rows.values()} == {(a, c)}
        for (year, _), p in zip(ys.items(), preds):
            assert rows[year]["predicted"] == (None if p is None else pytest.approx(p))
        assert rows[2026]["predicted"] == pytest.approx(level + trend)
        assert rows[2027]["predicted"] == pytest.approx(level + 2 * trend)
    assert not [r for r in out if r["series"] == "SE"]


def test_smoothing_matches_brute_force_on_table(spark, sf001):
    import os

    import duckdb

    from laborlens.plans import jobs

    path = os.path.join(sf001, "salary_records.parquet")
    con = duckdb.connect()
    series = {"ALL": con.execute(f"SELECT work_year, avg(salary_in_usd) FROM read_parquet('{path}') "
                                 f"WHERE salary_in_usd IS NOT NULL GROUP BY 1 ORDER BY 1").fetchall()}
    for level in ("EN", "MI", "SE", "EX"):
        series[level] = con.execute(f"SELECT work_year, avg(salary_in_usd) FROM read_parquet('{path}') "
                                    f"WHERE salary_in_usd IS NOT NULL AND experience_level = '{level}' "
                                    f"GROUP BY 1 ORDER BY 1").fetchall()
    out = jobs.smoothing_forecast(spark, sf001).collect()
    for name, pts in series.items():
        rows = {r["work_year"]: r for r in out if r["series"] == name}
        if len(pts) < 2:
            assert not rows
            continue
        sse, a, c, preds, level, trend = _holt([float(m) for _, m in pts])
        assert {(r["alpha"], r["beta"]) for r in rows.values()} == {(a, c)}
        for (year, mean), p in zip(pts, preds):
            assert rows[year]["actual"] == pytest.approx(mean, rel=1e-12)
            assert rows[year]["predicted"] == (None if p is None else pytest.approx(p, rel=1e-9))
        last = pts[-1][0]
        assert rows[last + 1]["predicted"] == pytest.approx(level + trend, rel=1e-9)
        assert rows[last + 2]["predicted"] == pytest.approx(level + 2 * trend, rel=1e-9)
