"""Exact percentiles against Spark's own, which holds a group in one task."""

import random

from pyspark.sql import functions as F

from laborlens.functions.ranks import percentiles
from test_properties import same_value


def test_percentiles_equal_those_of_one_task(spark):
    rng = random.Random(2)
    rows = [("wide", rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 12), rng.randint(1, 4)) for _ in range(900)]
    rows += [("narrow", 150_000.0 + rng.randint(0, 90), rng.randint(1, 9)) for _ in range(300)]
    rows += [(None, 7.5, 1), ("pair", 1.0, 1), ("pair", 2.0, 1), ("zero", 0.0, 5), ("zero", -0.0, 1), ("none", None, 3)]
    counted = spark.createDataFrame(rows, "g string, v double, c bigint").repartition(5)
    at = (0.0, 0.1, 0.25, 0.5, 0.975, 1.0)
    want = {r.g: (r.n, r.q) for r in counted.where("v IS NOT NULL").groupBy("g").agg(
        F.sum("c").alias("n"), F.percentile("v", list(at), F.col("c")).alias("q")).collect()}
    for key in ("g", "s"):  # a group may be a struct with nulls in it
        found = percentiles(counted.withColumn("s", F.struct("g")), key, at).collect()
        got = {(r[0] if key == "g" else r[0].g): (r.n, r.q) for r in found}
        assert set(got) == (set(want) if key == "s" else set(want) - {None})
        assert all(same_value(tuple(got[g][1]), tuple(want[g][1])) and got[g][0] == want[g][0] for g in got)
