"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.plan import broadcast_bounded, written

_FINE = 256  # ranges per doubling of a value: each spans 0.3% of it


def percentiles(counted: DataFrame, by: str, at: Sequence[float]) -> DataFrame:
    """(by, n, q): per group the number of values and the interpolated percentiles ``at``.

    ``counted`` has the group ``by`` (any type, structs too), a value ``v`` and its number of
    rows ``c``; rows without a value or a group are left out (a struct may hold nulls). First, each group's values are counted in
    narrow ranges. These counts tell in which ranges the wanted ranks lie, and only the
    values of these ranges are put in order. So no task holds all values of a group.
    """
    v = F.col("v")
    spread = (F.signum(v) * F.floor(F.log2(1 + F.abs(v)) * _FINE)).cast("bigint")
    rows = counted.where(v.isNotNull()).select(F.col(by).alias("g"), spread.alias("spread"), v.cast("double").alias("v"), "c")
    group = Window.partitionBy("g")
    sums = (rows.groupBy("g", "spread").agg(F.sum("c").alias("m"))
            .withColumn("before", F.sum("m").over(group.orderBy("spread")) - F.col("m"))
            .withColumn("n", F.sum("m").over(group)))

    places = [(F.col("n") - 1) * p for p in at]
    ranks = F.array(*[F.struct(F.lit(i).alias("i"), rank.cast("bigint").alias("rank"))
                      for i, place in enumerate(places) for rank in (F.floor(place), F.ceil(place))])

    def within(ranks, before, size):
        return F.filter(ranks, lambda r: (r.rank >= before) & (r.rank < before + size))

    # A few rows per group; where these are few too, values of other ranges are dropped without a shuffle.
    wanted = broadcast_bounded(written(
        sums.withColumn("ranks", within(ranks, F.col("before"), F.col("m"))).where(F.size("ranks") > 0).drop("m"), "wanted_ranks"))
    ordered = Window.partitionBy("g", "spread").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.col("before") + F.sum("c").over(ordered) - F.col("c")
    found = (rows.join(wanted, ["g", "spread"]).withColumn("earlier", earlier)
             .select("g", "n", "v", F.explode(within(F.col("ranks"), F.col("earlier"), F.col("c"))).alias("r")))
    ends = [F.min(F.when(F.col("r.i") == i, F.col("v"))).alias(f"low{i}") for i in range(len(at))]
    ends += [F.max(F.when(F.col("r.i") == i, F.col("v"))).alias(f"high{i}") for i in range(len(at))]
    q = [F.col(f"low{i}") * (1 - (place - F.floor(place))) + F.col(f"high{i}") * (place - F.floor(place))
         for i, place in enumerate(places)]
    return found.groupBy("g", "n").agg(*ends).select(F.col("g").alias(by), "n", F.array(*q).alias("q"))
