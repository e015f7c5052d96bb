"""Job alerts across restarts, rules of the input tables and the pay benchmark, on rows made up for the tests."""

import json
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens import schemas
from laborlens.functions.plan import scalars
from laborlens.operators import salaries
from laborlens.operators.benchmark import salary_benchmark
from laborlens.operators.validation import broken_rules
from laborlens.sources.tables import read_table

START = datetime(2025, 10, 1, tzinfo=timezone.utc)


def fetch(number, minutes, key, skills, **fields):
    payload = {"posting_key": key, "title": f"title {number}", "salary": {"min_k": 1, "max_k": 2, "currency": "USD"},
               "skills": skills, "scraped_at": "2025-10-01T00:00:00Z"} | fields
    return number, "board", START + timedelta(minutes=minutes), json.dumps(payload)


# Each list arrives as one file; the second holds a re-delivery, a wider posting and one that was sent earlier.
FILES = [
    [fetch(1, 10, "p", ["sql", "python", "r", "r", None, ""]), fetch(2, 11, "p", ["sql", "python", "r"]),
     fetch(3, 12, "q", ["sql", "python", "go"]), fetch(4, 13, "few", ["sql", "python"]),
     fetch(5, 14, "bad", ["sql", "python", "r"], title=None), fetch(6, 15, "rare", ["sql", "python", "cobol"])],
    [fetch(1, 40, "p", ["sql", "python", "r", "r", None, ""]), fetch(7, 41, "p", ["sql", "python", "go"]),
     fetch(8, 2, "q", ["go", "sql", "python"]), fetch(9, 43, "new", ["python", "r", "sql"])],
    [fetch(10, 50, "p", ["r", "python", "sql"])],
]
RESUMES = [(1, ["python", "r", "sql"]), (2, ["go", "python", "sql"]), (3, ["go", "python", "r", "sql"]), (4, [])]


def expected_alerts(files):
    first = {}
    rows = sorted({(when, number, payload) for rows in files for number, _, when, payload in rows}, key=lambda r: r[:2])
    for when, number, payload in rows:
        p = json.loads(payload)
        skills = sorted({s for s in p["skills"] if s})
        for resume, owned in RESUMES:
            if p["title"] and len(skills) >= 3 and set(skills) <= set(owned):
                first.setdefault((resume, p["posting_key"]), (number, when.replace(tzinfo=None), p["title"], skills))
    return {key: value for key, value in first.items()}


def test_broken_rules_of_hand_made_rows(spark):
    rows = [(1, "a", 5), (1, "a", 5), (1, "a", 5), (2, None, None), (2, None, None), (3, " a", 9), (None, "b", 1)]
    table = spark.createDataFrame(rows, "id int, code string, n int")
    codes = spark.createDataFrame([("a",), ("a",), (None,)], "c string")
    found = broken_rules(table, {"range": F.col("n") > 4}, unique=True, lookups={"code": ("code", codes)}).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "a", 5, "range", 3), (1, "a", 5, "repeat", 2), (2, None, None, "repeat", 1),
        (3, " a", 9, "range", 1), (3, " a", 9, "code", 1), (None, "b", 1, "code", 1)], key=str)
    assert broken_rules(table.limit(0), {"range": F.col("n") > 4}, unique=True).count() == 0


@pytest.fixture(scope="module")
def records(spark, data_root):
    return salaries.upsert_salary_records(None, read_table(spark, f"{data_root}/sf0.01", "salary_records")).cache()


def test_benchmark_beats_the_median_and_ignores_the_latest_salaries(spark, records):
    found = {r.record_id: r for r in salary_benchmark(records).collect()}
    (latest,) = scalars(records, F.max("work_year"))
    (median,) = scalars(records.where((F.col("work_year") < latest) & (F.col("salary_in_usd") > 0)), F.median("salary_in_usd"))
    assert len(found) == records.where(F.col("work_year") == latest).count()
    assert all(0 < r.expected_usd < float("inf") for r in found.values())
    paid = [r for r in found.values() if (r.salary_in_usd or 0) > 0]
    error = np.mean([abs(np.log(r.expected_usd / r.salary_in_usd)) for r in paid])
    assert error <= 0.95 * np.mean([abs(np.log(median / r.salary_in_usd)) for r in paid])
    assert all(r.gap_pct == pytest.approx(100 * (r.salary_in_usd / r.expected_usd - 1)) for r in paid)

    is_latest = F.col("work_year") == latest
    other = records.withColumn("salary_in_usd", F.when(~is_latest, F.col("salary_in_usd")).when(F.col("record_id") % 2 == 0, 7))
    changed = {r.record_id: r for r in salary_benchmark(other).collect()}
    assert all(changed[i].expected_usd == pytest.approx(r.expected_usd, rel=1e-9) for i, r in found.items())
    assert all((r.gap_pct is None) == (r.salary_in_usd is None) for r in changed.values())


def test_benchmark_of_unseen_values_and_few_records(spark):
    def record(i, year, title, usd):
        return (i, year, None, None, title, None, None, None, usd, None, None, None, None, START)

    one_year = spark.createDataFrame([record(1, 2024, "a", 5)], schemas.SALARY_RECORDS)
    assert salary_benchmark(one_year).count() == 0 and salary_benchmark(one_year.limit(0)).count() == 0
    rows = [record(1, 2023, "a", 100), record(2, 2024, "never seen", None), record(3, 2024, None, 50)]
    found = salary_benchmark(spark.createDataFrame(rows, schemas.SALARY_RECORDS)).orderBy("record_id").collect()
    assert [(r.record_id, r.salary_in_usd, round(r.expected_usd), r.gap_pct and round(r.gap_pct)) for r in found] == [
        (2, None, 100, None), (3, 50, 100, -50)]
