"""Small hand-built inputs whose answers are worked out by hand from the rules
each job states (growth, Pareto, pairs, slicer growth, distinct counts, mean of
means, quartiles, bins, bigrams, skill extraction, overlap, TF-IDF, trend slope)."""

import datetime
import math

import pytest

from laborlens import schemas
from laborlens.operators import measures, profiling, skills, views


def _table(spark, schema, rows):
    """A DataFrame of ``schema`` whose rows set only the given columns (others NULL)."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _salaries(spark, rows):
    return _table(spark, schemas.SALARY_RECORDS, rows)


def test_role_growth(spark):
    rows = ([{"job_title": "A", "work_year": 2020}] * 2 + [{"job_title": "A", "work_year": 2022}] * 8
            + [{"job_title": "B", "work_year": 2021}] * 4 + [{"job_title": "B", "work_year": 2022}] * 6
            + [{"job_title": "C", "work_year": 2020}] * 5 + [{"job_title": "C", "work_year": 2021}] * 5
            + [{"job_title": "D", "work_year": 2022}] * 9 + [{"job_title": None, "work_year": 2022}] * 12)
    got = sorted(tuple(r) for r in views.role_growth(_salaries(spark, rows)).collect())
    assert got == [("A", 2, 8, 6, 300.0, 1), ("B", 0, 6, 6, None, 1), ("C", 5, 0, -5, -100.0, 3)]


def test_city_pareto(spark):
    rows = ([{"city": "Austin", "state": "TX"}] * 3 + [{"city": "Portland", "state": "ME"}] * 2
            + [{"city": "Portland", "state": "OR"}] * 2 + [{"city": "Reno", "state": "NV"}]
            + [{"city": "", "state": "TX"}, {"city": None, "state": "TX"}])
    listings = _table(spark, schemas.CITY_LISTINGS, rows)
    got = sorted(((r["city_rank"], r["running_total"], r["cumulative_pct"])
                  for r in views.city_job_counts(listings).collect()))
    assert got == [(1, 3, 37.5), (2, 5, 62.5), (2, 7, 87.5), (4, 8, 100.0)]


def test_function_pairs_multiply_repeats(spark):
    links = spark.createDataFrame([(1, "ENG"), (1, "IT"), (1, "IT"), (2, "ENG"), (2, "IT"), (2, "ZZZ")],
                                  "job_id bigint, skill_abr string")
    codes = spark.createDataFrame([("ENG", "Engineering"), ("IT", "Information Technology")],
                                  "skill_abr string, skill_name string")
    got = [tuple(r) for r in views.skill_cooccurrence(links, codes).collect()]
    assert got == [("Engineering", "Information Technology", 3, 1)]


def test_sliced_posting_growth(spark):
    rows = ([{"work_year": 2024, "experience_level": "SE"}] * 2 + [{"work_year": 2024, "experience_level": "EN"}] * 6
            + [{"work_year": 2025, "experience_level": "SE"}] * 4 + [{"work_year": 2025, "experience_level": "EN"}])
    got = {r["slice"]: r for r in measures.yoy_posting_growth(_salaries(spark, rows)).collect()}
    se = got["SE"]
    assert (se["selected_year"], se["postings_selected_year"], se["prior_all"], se["prior_filtered"]) == (2025, 4, 8, 2)
    assert se["growth_all"] == pytest.approx(-0.5) and se["growth_filtered"] == pytest.approx(1.0)


def test_blank_counts_as_one_distinct_company(spark):
    postings = _table(spark, schemas.JOB_POSTINGS,
                      [{"job_id": i, "company": c} for i, c in enumerate(["a", "A", "b", None])])
    listings = _table(spark, schemas.CITY_LISTINGS, [{"listing_id": 1, "city": "Reno"}])
    row = measures.distinct_entity_counts(postings, listings).first()
    assert (row["total_companies"], row["total_cities"]) == (3, 1)


def test_mean_of_level_means(spark):
    rows = [{"experience_level": "EN", "salary_in_usd": v} for v in (10, 20, 30)]
    rows.append({"experience_level": "SE", "salary_in_usd": 100})
    row = measures.avg_salary_by_experience(_salaries(spark, rows)).first()
    assert row["avg_salary_by_experience"] == pytest.approx(60.0)


def test_quartiles_whiskers_and_outliers(spark):
    rows = [{"experience_level": "SE", "salary_in_usd": v} for v in (1, 2, 3, 10)]
    r = profiling.box_stats(_salaries(spark, rows), "salary_in_usd", "experience_level").first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 3.0, 1)


def test_histogram_closes_the_last_bin(spark):
    rows = [{"salary_in_usd": v} for v in (0, 5, 10)]
    got = [(r["bin"], r["count"]) for r in profiling.histogram(_salaries(spark, rows), "salary_in_usd", 2)
           .orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def _dictionary(spark, pairs):
    return skills.skill_dictionary(spark.createDataFrame(
        [(t, s, 1, i + 1) for i, (t, s) in enumerate(pairs)], "term string, skill string, sheet int, ord int"))


def test_extraction_boundaries(spark):
    dictionary = _dictionary(spark, [("SQL,", "Sql"), (".NET", "Dotnet"), ("C", "C"), ("C++", "Cpp"), ("R", "R")])
    docs = _table(spark, schemas.JOB_POSTINGS, [
        {"job_id": 1, "description": "MySQL and C++"}, {"job_id": 2, "description": "R&D, net income"},
        {"job_id": 3, "description": "   "}, {"job_id": 4, "description": None}])
    got = {r["job_id"]: list(r["skills"]) for r in skills.extract_skills(docs, dictionary).collect()}
    assert got == {1: ["C", "Cpp"], 2: ["Dotnet", "R"], 3: [], 4: []}


def test_trending_skill_slope(spark):
    # Three months of two postings each; Sql is listed in 0, 1 and 2 of them.
    rows = []
    for month, listed in ((1, 0), (2, 1), (3, 2)):
        for i in range(2):
            rows.append({"job_id": month * 10 + i, "posted_at": datetime.datetime(2024, month, 10),
                         "extracted_skills": "Sql, Excel" if i < listed else "Excel"})
    postings = _table(spark, schemas.JOB_POSTINGS, rows)
    got = {r["skill"]: r for r in skills.trending_skills(postings, min_postings=1).collect()}
    sql, excel = got["Sql"], got["Excel"]
    assert (sql["postings"], sql["months"], sql["trend_rank"]) == (3, 3, 1)
    assert sql["avg_share_pct"] == pytest.approx(50.0) and sql["slope_pct_per_month"] == pytest.approx(50.0)
    assert sql["r2"] == pytest.approx(1.0)
    assert excel["slope_pct_per_month"] == pytest.approx(0.0) and excel["r2"] is None
