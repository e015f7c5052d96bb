"""Small planning helpers: size-checked broadcasts and table-level scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.session import work_dir

# Lookups and dictionaries at or below this many rows are broadcast; larger ones
# go through a shuffle join, where adaptive execution can still pick a broadcast
# at run time if the side turns out small.
BROADCAST_MAX_ROWS = 200_000


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Meant for tables read from storage (lookups, dictionaries), which are cheap
    to count. A table derived from large inputs (an aggregate of the fact rows)
    is joined plainly instead: counting it here would run its whole lineage a
    second time, while adaptive execution measures it once materialised and
    broadcasts it only if it is small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rank_desc(df: DataFrame, value: str, name: str, dense: bool = False) -> DataFrame:
    """``df`` plus column ``name``: the descending competition rank (or dense rank)
    of each row by ``value``, NULL values last, computed on the distinct values.

    A row's competition rank is one plus the number of rows with a larger value,
    and its dense rank one plus the number of larger distinct values; both depend
    on the value alone. So the ordered window, which Spark runs in a single task,
    sees one row per distinct value (for integer counts that add up to N, at most
    sqrt(2N) of them) instead of one row per ranked entity, and the ranks are
    joined back on the value.
    """
    hist = df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.orderBy(F.desc_nulls_last("_v"))
    if dense:
        r = F.row_number().over(w)
    else:
        before = F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, -1))
        r = F.coalesce(before, F.lit(0)) + F.lit(1)
    ranks = hist.select("_v", r.cast("int").alias(name))
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"])).drop("_v")


def scalars(df: DataFrame, *aggs) -> tuple:
    """Evaluate one-row aggregates of a table (bounds, totals) and return them as values.

    The aggregate runs distributed with map-side partial aggregation; only one row
    reaches the driver. Used where a whole-table bound (first and last year,
    histogram range, corpus size) parameterises the rest of the plan.
    """
    row = df.agg(*aggs).first()
    return tuple(row) if row is not None else tuple(None for _ in aggs)


def numbered_top(df: DataFrame, order: list, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``, numbered 1..n in column ``name``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best ``n`` before one merge), so at most ``n`` rows reach the single-task
    numbering window, however large ``df`` is.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared folder, for results that several steps read.

    What follows reads the table instead of computing it again, also after an executor is lost.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
