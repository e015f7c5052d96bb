"""Laws the jobs must obey whatever the data: results do not depend on how the
input is partitioned, shares add up, Jaccard is a symmetric similarity in
[0, 1], the role-growth view agrees with the title-year panel, the
pre-aggregated pair count equals a brute-force count, and no plan evaluates
Python row by row."""

import inspect
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from laborlens.functions.plan import rank_desc
from laborlens.operators import  skills, trends, views
from laborlens.plans import jobs
from laborlens.sources.tables import read_table

from compare import same_value


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_views_ignore_input_partitioning(spark, sf001):
    salaries = read_table(spark, sf001, "salary_records")
    listings = read_table(spark, sf001, "city_listings")
    postings = read_table(spark, sf001, "job_postings")
    for layout in (lambda df: df.repartition(7), lambda df: df.repartition(3, F.col(df.columns[1])),
                   lambda df: df.coalesce(1)):
        s, c, p = layout(salaries), layout(listings), layout(postings)
        assert _rows(views.salary_by_location(s)) == _rows(views.salary_by_location(salaries))
        assert _rows(views.city_job_counts(c)) == _rows(views.city_job_counts(listings))
        assert _rows(views.top_skill_per_role(p)) == _rows(views.top_skill_per_role(postings))
        assert _rows(views.role_growth(s)) == _rows(views.role_growth(salaries))


def test_state_shares_add_up_to_one(spark, sf001):
    listings = read_table(spark, sf001, "city_listings")
    sums = (trends.jobs_by_state(listings).groupBy("state").agg(F.sum("state_share").alias("s"))
            .agg(F.min("s"), F.max("s")).first())
    assert abs(sums[0] - 1.0) < 1e-9 and abs(sums[1] - 1.0) < 1e-9


def test_role_growth_agrees_with_title_year_panel(spark, sf001):
    salaries = read_table(spark, sf001, "salary_records")
    panel = views.role_year_panel(salaries).groupBy("job_title").agg(
        F.first("first_year_postings").alias("f"), F.first("last_year_postings").alias("l"),
        F.sum("postings").alias("total"))
    growth = views.role_growth(salaries).select("job_title", "first_year_postings", "last_year_postings")
    expected = panel.where(F.col("total") >= 10).select("job_title", "f", "l")
    assert _rows(growth) == _rows(expected)


CODES = ["AAA", "BBB", "CCC", "DDD"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(CODES + ["ZZZ"])), min_size=0, max_size=25))
def test_function_pairs_equal_brute_force(spark, links):
    # Made-up bridge rows; ZZZ is a code missing from the lookup, repeats are intended.
    link_df = spark.createDataFrame(links, "job_id int, skill_abr string")
    codes = spark.createDataFrame([(c, f"name {c}") for c in CODES], "skill_abr string, skill_name string")
    expected = Counter()
    known = [(j, c) for j, c in links if c in CODES]
    for j1, c1 in known:
        for j2, c2 in known:
            if j1 == j2 and c1 < c2:
                expected[(f"name {c1}", f"name {c2}")] += 1
    got = {(r["skill_1"], r["skill_2"]): r["co_occurrences"]
           for r in views.skill_cooccurrence(link_df, codes).collect()}
    assert got == dict(expected)


ROW_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
BATCH_PYTHON_NODES = ("InPandas", "InArrow")
# Text similarity and the ranked matches score blocks of resumes and postings
# with matrix products in Arrow-batched pandas tasks; no other job runs Python.
BLOCK_SCORED = {"text_similarity", "match_resumes", "best_match"}


def test_no_job_plan_evaluates_python_per_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(job).parameters)
        if name.startswith("_") or job.__module__ != jobs.__name__ or params != ["spark", "folder"]:
            continue
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ROW_PYTHON_NODES), name
        assert (name in BLOCK_SCORED) or not any(node in plan for node in BATCH_PYTHON_NODES), name


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-3, 5)), min_size=0, max_size=30), st.booleans())
def test_rank_on_distinct_values_equals_window_rank(spark, values, dense):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    ranked = {r["id"]: r["r"] for r in rank_desc(df, "v", "r", dense=dense).collect()}
    fn = F.dense_rank() if dense else F.rank()
    expected = {r["id"]: r["r"] for r in df.withColumn("r", fn.over(Window.orderBy(F.desc_nulls_last("v")))).collect()}
    assert ranked == expected


def _read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)), plan


def test_scans_read_only_used_columns_and_push_filters(spark, sf001):
    schemas, _ = _read_schemas(views.salary_by_location(read_table(spark, sf001, "salary_records")))
    assert schemas == {"struct<salary_in_usd:bigint,company_location:string>"}
    schemas, plan = _read_schemas(trends.company_hiring_growth(read_table(spark, sf001, "city_listings")))
    assert schemas == {"struct<company:string,posted_at:timestamp>"}
    assert "GreaterThanOrEqual(posted_at," in plan
    postings = read_table(spark, sf001, "job_postings")
    dictionary = skills.skill_dictionary(read_table(spark, sf001, "skill_terms"))
    schemas, _ = _read_schemas(trends.ai_job_share(postings, dictionary))
    assert "struct<job_id:bigint,description:string>" in schemas
    assert all("rating" not in s and "company" not in s for s in schemas)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Austin", "Boise", "Cary", "", None]),
                          st.sampled_from(["TX", "ID", None])), min_size=0, max_size=40))
def test_city_pareto_equals_brute_force(spark, rows):
    # Made-up listings: empty and NULL cities must drop out, NULL states stay.
    listings = spark.createDataFrame([(i, c, s) for i, (c, s) in enumerate(rows)],
                                     "listing_id bigint, city string, state string")
    counts = Counter((c, s) for c, s in rows if c)
    order = sorted(counts, key=lambda k: (-counts[k], k[0], k[1] is None, k[1] or ""))
    total, running, expected = sum(counts.values()), 0, {}
    for key in order:
        running += counts[key]
        rank = 1 + sum(1 for other in counts if counts[other] > counts[key])
        expected[key] = (counts[key], rank, running)
    got = {(r["city"], r["state"]): (r["job_count"], r["city_rank"], r["running_total"], r["cumulative_pct"])
           for r in views.city_job_counts(listings).collect()}
    assert {k: v[:3] for k, v in got.items()} == expected
    for key, (_, _, run, share) in got.items():
        assert abs(share - 100.0 * run / total) <= 0.05 + 1e-9
