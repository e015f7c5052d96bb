"""Overlaps, career paths and skill gaps of a few hand-made resumes and postings."""

import pytest

from laborlens import schemas
from laborlens.operators import measures


@pytest.fixture(scope="module")
def tables(spark):
    def posting(i, category, skills, pay):
        return i, f"job {i}", category, None, None, None, skills, pay, None, None, None

    postings = [posting(i, "Analyst", "SQL,Excel", 60.0) for i in range(3)] + [posting(3, "Analyst", "SQL", 80.0)]
    postings += [posting(10 + i, "Engineer", "SQL,Python,Go", 100.0) for i in range(2)]
    postings += [posting(20, "Manager", " Excel , Excel", None), posting(30, None, "Go", 5.0), posting(31, "Analyst", "", 1.0)]
    resumes = [(1, "sql and EXCEL", "Analyst", "Engineer", None), (2, "python, go; sql", "Engineer", "Analyst", None),
               (3, "", "Astronaut", None, None)]
    terms = [(t, t if t == "SQL" else t.capitalize(), 1, i) for i, t in enumerate(("SQL", "excel", "python", "go"))]
    return (spark.createDataFrame(resumes, schemas.CANDIDATE_RESUMES), spark.createDataFrame(postings, schemas.JOB_POSTINGS),
            spark.createDataFrame(terms, schemas.SKILL_TERMS).select("term", "skill", "ord"))


def test_growth_reads_salaries_once(spark):
    def record(i, year, level, usd):
        return (i, year, level, None, None, None, None, None, usd, None, None, None, None, None)

    rows = [record(1, 2023, "SE", 100), record(2, 2024, "se", 300), record(3, 2024, "EN", 100), record(4, 2022, "MI", 10),
            record(5, 2024, "EN", 200)]
    table = spark.createDataFrame(rows, schemas.SALARY_RECORDS)
    found = measures.yoy_posting_growth(table)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("ALL", 2024, 3, 1, 2.0, 1, 2.0), ("EN", 2024, 2, 1, 1.0, None, None), ("MI", 2022, 1, None, None, None, None),
        ("SE", 2024, 1, 1, 0.0, 1, 0.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
