"""Small tables whose results are known by hand. All rows are made up for the tests."""

import datetime as dt
import json
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from laborlens import schemas
from laborlens.operators import clustering, forecast, trends
from laborlens.operators.cleaning import clean_postings
from laborlens.plans import jobs
from laborlens.sources.tables import read_table


def salaries(spark, per_year):
    rows = [(2020 + i, float(v)) for i, values in enumerate(per_year) for v in values]
    return spark.createDataFrame(rows, "work_year int, salary_in_usd double").withColumn("experience_level", F.lit("EN"))


def postings(spark, rows):
    """Postings from (job_id, columns that are not null)."""
    return spark.createDataFrame([tuple({"job_id": i, **given}.get(c) for c in schemas.JOB_POSTINGS.fieldNames())
                                  for i, given in rows], schemas.JOB_POSTINGS)


def fetch(i, minute=0, salary=(50, 60), tail="", **changed):
    payload = {"posting_key": "k", "title": "Analyst", "company": "C", "location": "X, CA", "work_mode": None,
               "salary": {"min_k": salary[0], "max_k": salary[1]}, "skills": ["SQL"],
               "scraped_at": f"2025-10-01T10:{minute:02d}:00Z"} | changed
    return i, "board", dt.datetime(2025, 10, 1, 12, i), json.dumps(payload) + tail


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.SCRAPED_POSTINGS)


def test_constant_means_have_no_r2(spark):
    same = salaries(spark, [[76798, 76798, 76799, 76799, 76799]] * 6)
    for fit in (forecast.linear_forecast, forecast.quadratic_forecast, forecast.forecast_by_level):
        assert {r["r2"] for r in fit(same).collect()} == {None}


def test_equal_smoothing_errors_take_the_smallest_parameters(spark):
    line = salaries(spark, [[70], [77], [84], [91], [98]])
    assert {(r["alpha"], r["beta"]) for r in forecast.smoothing_forecast(line).collect()} == {(0.1, 0.1)}


def test_years_without_mentions_count_as_zero(spark):
    rows = [(year, skill) for year, skill, n in ((2023, "SQL", 10), (2025, "SQL", 4), (2024, "R", 1)) for _ in range(n)]
    table = postings(spark, [(i, {"extracted_skills": s, "posted_at": dt.datetime(y, 6, 1)}) for i, (y, s) in enumerate(rows)])
    found = {r["work_year"]: (r["actual"], round(r["predicted"], 6)) for r in forecast.skill_demand_forecast(table).collect()}
    assert found == {2023: (10, 7.666667), 2024: (0, 4.666667), 2025: (4, 1.666667), 2026: (None, -1.333333),
                     2027: (None, -4.333333)}


def test_results_of_one_folder_outlive_those_of_another(spark):
    a, b = (tempfile.mkdtemp(prefix="feed-", dir="/tmp") for _ in range(2))
    for folder, n in ((a, 1), (b, 2)):
        feed_rows(spark, [fetch(i, title="") for i in range(n)]).write.parquet(f"{folder}/scraped_postings.parquet")
    first, second = jobs.feed_quarantine(spark, a), jobs.feed_quarantine(spark, b)
    assert (first.count(), second.count()) == (1, 2)


@pytest.mark.parametrize("job", [jobs.stream_feed_counts, jobs.stream_skill_mentions])
def test_stream_jobs_go_on_where_they_stopped(spark, job):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    assert job(spark, folder).collect() == []
    for n, ids in ((2, (1, 2)), (3, (2, 3))):  # fetch 2 is delivered twice
        feed_rows(spark, [fetch(i) for i in ids]).write.mode("append").parquet(f"{folder}/scraped_postings.parquet")
        assert [(r["fetches"], r["postings"]) for r in job(spark, folder).collect()] == [(n, 1)]


@pytest.mark.parametrize("job", [jobs.stream_feed_counts, jobs.stream_skill_mentions])
def test_stream_jobs_read_a_rewritten_file_again(spark, job):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for n in (2, 3, 3):
        feed_rows(spark, [fetch(i) for i in range(n)]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/written")
        (part,) = Path(folder, "written").glob("part-*.parquet")
        shutil.copyfile(part, f"{folder}/scraped_postings.parquet")
        assert [(r["fetches"], r["postings"]) for r in job(spark, folder).collect()] == [(n, 1)]


def test_k_means_refills_an_emptied_cluster(spark):
    points = [(f"s{i:02d}", [float(x), 0.0]) for i, x in enumerate([0, 0, 0, 0, 0, 0, 5, 9])]
    vectors = spark.createDataFrame(points, "skill string, values array<double>")
    results = []
    for n in (1, 8):
        runs, assigned = clustering.kmeans_starts(vectors.repartition(n), [2, 3], restarts=10, seed=42)
        assert {(k, used) for _, k, _, _, used in runs} == {(2, 2), (3, 3)}
        results.append(sorted(assigned.collect()))
    assert results[0] == results[1]


def test_cleaned_postings(spark):
    table = postings(spark, [
        (1, {"title_category": "bi analyst", "company": " ACME", "state": " CA", "extracted_skills": "SQL, R,,SQL,"}),
        (2, {"title_category": "BI Analyst", "company": "Acme", "state": "ca", "extracted_skills": " , "}),
        (3, {"title_category": "BI Analyst", "company": "UNKNOWN", "state": " "}), (4, {"state": "CA"})])
    once = clean_postings(table)
    found = [(r["title_category"], r["company"], r["state"], r["extracted_skills"]) for r in once.orderBy("job_id").collect()]
    assert found == [("BI Analyst", "ACME", "CA", "SQL, R"), ("BI Analyst", "ACME", "CA", None),
                     ("BI Analyst", "Unknown", None, None), (None, "Unknown", "CA", None)]
    assert sorted(clean_postings(once).collect(), key=str) == sorted(once.collect(), key=str)


def test_certification_trends(spark):
    table = postings(spark, [(1, {"description": "needs dcqa.", "posted_at": dt.datetime(2023, 1, 1)}),
                             (2, {"description": "DCQAS", "posted_at": dt.datetime(2025, 1, 1)}), (3, {"description": "DCQA"})])
    wanted = spark.createDataFrame([(1, "Data Quality (DCQA)"), (2, None), (9, "DCQA")], "job_id long, requirements string")
    terms = spark.createDataFrame([("DCQA", "Q"), ("data quality", "Q"), (" ", "Blank")], "term string, certification string")
    found = trends.certification_trends(table, wanted, terms).orderBy("certification", "year").collect()
    assert [tuple(r) for r in found] == [
        ("Blank", 2023, 0, 0.0, None), ("Blank", 2024, 0, None, 0), ("Blank", 2025, 0, 0.0, 0),
        ("Q", 2023, 1, 100.0, None), ("Q", 2024, 0, None, -1), ("Q", 2025, 0, 0.0, 0)]


def test_registered_tables_are_read_whole(spark, sf001):
    assert jobs.clean_postings(spark, sf001).count() == read_table(spark, sf001, "job_postings").count()
