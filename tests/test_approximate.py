"""Error bounds of the approximate dashboard statistics, against exact answers."""

import math
import os

import duckdb

from laborlens.operators import measures, profiling
from laborlens.plans import jobs
from laborlens.sources.tables import read_table


def test_quantile_ranks_within_one_percent(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "salary_records.parquet")
    exact = {}
    for loc, v in con.execute(f"SELECT company_location, list(salary_in_usd ORDER BY salary_in_usd) "
                              f"FROM read_parquet('{path}') WHERE salary_in_usd IS NOT NULL GROUP BY 1").fetchall():
        exact[loc] = v
    rows = jobs.approx_salary_quantiles(spark, sf001).collect()
    assert {r["company_location"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["company_location"]]
        n = len(values)
        assert r["n"] == n
        for p, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "a returned quantile is an actual salary"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_distinct_companies_close_and_bounded(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "city_listings.parquet")
    exact = dict(con.execute(f"SELECT state, count(DISTINCT company) FROM read_parquet('{path}') GROUP BY 1").fetchall())
    rows = jobs.approx_distinct_companies(spark, sf001).collect()
    assert {r["state"] for r in rows} == set(exact)
    close = [abs(r["companies"] - exact[r["state"]]) <= 0.05 * exact[r["state"]] for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(r["companies"] <= r["listings"] for r in rows)


def _rank_close(values, got, p, tolerance):
    target = math.ceil(p * len(values))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(rk - target) for rk in ranks) <= tolerance * len(values) + 1


def test_approximate_option_of_the_salary_percentiles(spark, sf001):
    salaries = read_table(spark, sf001, "salary_records")
    con = duckdb.connect()
    path = os.path.join(sf001, "salary_records.parquet")
    (values,) = con.execute(f"SELECT list(salary_in_usd ORDER BY salary_in_usd) FROM read_parquet('{path}') "
                            "WHERE salary_in_usd IS NOT NULL").fetchone()
    overall = (measures.sliced_salary_measures(salaries, accuracy=1000)
               .where("year_all AND level_all AND size_all").first())
    exact = measures.sliced_salary_measures(salaries).where("year_all AND level_all AND size_all").first()
    assert overall["total_postings"] == exact["total_postings"]
    assert math.isclose(overall["avg_salary"], exact["avg_salary"], rel_tol=1e-9)
    for p, name in ((0.5, "median_salary"), (0.25, "salary_p25"), (0.75, "salary_p75")):
        assert _rank_close(values, overall[name], p, 0.001)
    cards = {r["measure"]: r["value"] for r in measures.kpi_cards(
        salaries, read_table(spark, sf001, "job_postings"), read_table(spark, sf001, "ai_job_market"),
        read_table(spark, sf001, "ai_task_impact"), accuracy=1000).where("page = 'salary'").collect()}
    assert _rank_close(values, cards["median_salary"], 0.5, 0.001)
    boxes = {r["experience_level"]: r for r in
             profiling.box_stats(salaries, "salary_in_usd", "experience_level", accuracy=1000).collect()}
    exact_boxes = {r["experience_level"]: r for r in
                   profiling.box_stats(salaries, "salary_in_usd", "experience_level").collect()}
    assert set(boxes) == set(exact_boxes)
    assert all(boxes[k]["n"] == exact_boxes[k]["n"] for k in boxes)
