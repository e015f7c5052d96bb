"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.storage import stored


def _hung_on_smallest(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours linked to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _joined_below(links: DataFrame) -> DataFrame:
    """Every node, and its smaller neighbours, linked to the smallest of these."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").where("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node of its component.

    Alternates two star operations until nothing changes. A node with very many
    links is reduced to its smallest neighbour before anything is joined.
    """
    now = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(),
                 "components")
    state = None
    while True:
        now = stored(_joined_below(_hung_on_smallest(now)), "components")
        last, state = state, now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b"))).first()
        if state == last:
            break
    return now.select(F.col("b").alias("node"), F.col("a").alias("root")).union(now.select("a", "a").distinct())
