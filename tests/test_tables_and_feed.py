"""Round trips and idempotence of the jobs that write tables, and the stream restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from laborlens.operators import salaries, views
from laborlens.plans import jobs
from laborlens.session import checkpoint_dir
from laborlens.sources.marts import publish_marts
from laborlens.sources.tables import read_table, read_tables


def test_publish_marts_rerun_replaces(spark, sf001):
    path = tempfile.mkdtemp(prefix="marts-", dir="/tmp")
    tables = read_tables(spark, sf001, ("salary_records", "job_postings", "city_listings", "job_skill_links",
                                        "skill_codes"))
    marts = views.build_views(tables)
    first = {r["mart"]: r["rows"] for r in publish_marts(spark, marts, path).collect()}
    second = {r["mart"]: (r["rows"], r["columns"]) for r in publish_marts(spark, marts, path).collect()}
    assert set(first) == {f"dim_{n}" for n in marts}
    for name, df in marts.items():
        assert second[f"dim_{name}"] == (df.count(), len(df.columns)) and first[f"dim_{name}"] == df.count()


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    table = read_table(spark, sf001, "salary_records")
    early, late = table.where(F.col("reported_at") < "2024-01-01"), table.where(F.col("reported_at") >= "2024-01-01")
    once = salaries.upsert_salary_records(None, table)
    forward = salaries.upsert_salary_records(salaries.upsert_salary_records(None, early), late)
    backward = salaries.upsert_salary_records(salaries.upsert_salary_records(None, late), early)
    again = salaries.upsert_salary_records(forward, late)
    key = sorted(once.collect())
    assert sorted(forward.collect()) == key and sorted(backward.collect()) == key and sorted(again.collect()) == key


def test_upsert_job_rerun_keeps_the_table(spark, sf001):
    once = sorted(jobs.upsert_salary_records(spark, sf001).collect())
    twice = sorted(jobs.upsert_salary_records(spark, sf001).collect())
    expected = sorted(salaries.upsert_salary_records(None, read_table(spark, sf001, "salary_records")).collect())
    assert once == twice == expected


class _StandInSession:
    """Just enough of a session for the shared-folder rule: no folder configured."""

    def __init__(self, master):
        self.conf = type("Conf", (), {"get": lambda self, key, default=None: default})()
        self.sparkContext = type("Context", (), {"master": master, "getCheckpointDir": lambda self: None,
                                                 "setCheckpointDir": lambda self, path: None})()


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_StandInSession("yarn"))
    assert os.path.isdir(checkpoint_dir(_StandInSession("local[2]")))
