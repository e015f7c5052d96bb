"""Hand-worked values of the dashboard measures, table profiles and ad-hoc SQL, and the
skill projection against NumPy on tables built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens.operators import clustering, measures, profiling
from laborlens.sources import tables

SALARIES = "work_year int, salary_in_usd bigint, experience_level string"


@pytest.fixture(scope="module")
def dashboard(spark):
    salaries = [(2024, 100, "SE"), (2024, 200, "EN"), (2025, 300, "SE"), (2025, None, "SE"), (2025, 500, "EN"), (2023, 50, "MI")]
    return {"salaries": spark.createDataFrame(salaries, SALARIES),
            "postings": spark.createDataFrame([("Acme",), ("ACME",), ("",), (None,), ("Bolt",)], "company string"),
            "ai_market": spark.createDataFrame([("High", "Yes"), ("low", "no"), ("HIGH", None), (None, "yes")],
                                               "automation_risk string, remote_friendly string"),
            "ai_impact": spark.createDataFrame([(0.5,), (1.5,), (None,)], "ai_workload_ratio double")}


def _cards(df):
    rows = df.collect()
    found = {(r["page"], r["measure"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_kpi_cards(dashboard):
    assert _cards(measures.kpi_cards(**dashboard)) == {
        ("executive", "total_postings"): 6, ("executive", "avg_salary"): 230, ("executive", "total_companies"): 3,
        ("executive", "remote_friendly_share"): 0.5, ("salary", "avg_salary"): 230, ("salary", "median_salary"): 200,
        ("salary", "salary_p25"): 100, ("salary", "salary_p75"): 300, ("ai", "avg_ai_workload_ratio"): 1,
        ("ai", "high_automation_risk_jobs"): 2, ("ai", "remote_friendly_share"): 0.5,
        ("forecast", "yoy_posting_growth"): 0.5, ("forecast", "yoy_salary_growth"): pytest.approx(400 / 150 - 1)}


def test_kpi_cards_of_one_page_under_slicers(dashboard):
    senior = {"salaries": F.col("experience_level") == "SE"}
    assert _cards(measures.kpi_cards(**dashboard, page="executive", filters=senior)) == {
        ("executive", "total_postings"): 3, ("executive", "avg_salary"): 200, ("executive", "total_companies"): 3,
        ("executive", "remote_friendly_share"): 0.5}
    # Two senior rows of 2025 against both rows of 2024, then against its one senior row.
    assert _cards(measures.kpi_cards(**dashboard, page="forecast", filters=senior)) == {
        ("forecast", "yoy_posting_growth"): 0, ("forecast", "yoy_salary_growth"): 1}
    assert _cards(measures.kpi_cards(**dashboard, page="forecast", filters=senior, keep_filters=True)) == {
        ("forecast", "yoy_posting_growth"): 1, ("forecast", "yoy_salary_growth"): 2}
    nobody = {"salaries": F.lit(False)}
    assert set(_cards(measures.kpi_cards(**dashboard, page="forecast", filters=nobody)).values()) == {None}
    with pytest.raises(ValueError):
        measures.kpi_cards(**dashboard, page="sales")


def test_mart_measures(spark):
    views = {"salary_by_skill": spark.createDataFrame([("sql", 12, 90.0), ("r", 10, 70.0)],
                                                      "skill string, job_count bigint, avg_salary_k double"),
             "skill_cooccurrence": spark.createDataFrame([(7,), (9,)], "co_occurrences bigint"),
             "city_job_counts": spark.createDataFrame([(3,), (4,)], "job_count bigint"),
             "salary_by_location": spark.createDataFrame([(100.0,), (300.0,)], "avg_salary double"),
             "top_analyst_companies": spark.createDataFrame([(5,), (6,)], "analyst_job_count bigint"),
             "salary_by_company_size": spark.createDataFrame([(10.0,), (20.0,), (None,)], "avg_salary double")}
    assert measures.mart_measures(views).first().asDict() == {
        "skill_mentions": 22, "avg_salary_by_skill": 80, "top_pair_count": 9, "jobs_in_city": 7,
        "avg_salary_by_location": 200, "analyst_jobs_by_company": 11, "avg_salary_by_company_size": 15}


def test_column_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "`a.b` int, c string")
    assert [tuple(r) for r in profiling.column_profile(df).orderBy("position").collect()] == [
        ("a.b", "int", 1, 2, 3), ("c", "string", 2, 1, 3)]


def test_sql_over_views_replaces_earlier_definitions(spark):
    query = "SELECT jobs.id, doubled.id AS twice FROM jobs JOIN doubled ON doubled.id = 2 * jobs.id"
    for n in (3, 5):
        jobs = spark.range(n)
        got = tables.sql_over_views(spark, {"jobs": jobs}, {"doubled": jobs.select((2 * F.col("id")).alias("id"))}, query)
        assert sorted(map(tuple, got.collect())) == [(i, 2 * i) for i in range(n)]


@pytest.mark.parametrize("directions", [4, 64])
def test_projection_by_subspace_iteration(spark, directions):
    rng = np.random.default_rng(1)
    listed = [(job, f"s{s:02}") for job in range(150) for s in set(rng.zipf(1.5, 5) % 20)] + [(999, "alone")]
    incidence = spark.createDataFrame([(int(j), s) for j, s in listed], "job_id bigint, skill string")
    matrix = clustering.skill_cooccurrence_matrix(incidence)
    got = {r["skill"]: r[1:] for r in clustering.skill_projection(incidence, matrix, directions=directions).collect()}

    names = sorted({s for _, s in listed})
    counts = np.zeros((len(names), len(names)))
    for r in matrix.collect():
        counts[names.index(r["skill_1"]), names.index(r["skill_2"])] = r["co_postings"]
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    spread = shares.std(axis=0)
    z = (shares - shares.mean(axis=0)) / np.where(spread > 0, spread, 1)
    top = np.linalg.eigh(z.T @ z)[1][:, :-3:-1]
    top *= np.sign(top[np.abs(top).argmax(axis=0), range(2)])
    assert np.allclose([got[s] for s in names], z @ top, atol=1e-6)


def test_projection_of_few_skills(spark):
    empty = spark.createDataFrame([], "job_id bigint, skill string")
    assert clustering.skill_projection(empty, clustering.skill_cooccurrence_matrix(empty)).collect() == []
    one = spark.createDataFrame([(1, "sql")], "job_id bigint, skill string")
    assert [tuple(r) for r in clustering.skill_projection(one, clustering.skill_cooccurrence_matrix(one)).collect()] == [
        ("sql", 0.0, 0.0)]
