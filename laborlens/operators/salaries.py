"""The current salary table: restated records merged so the latest report wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_salary_records(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``current``: one row per record_id, the row with the
    latest ``reported_at``. Rows equal in (record_id, reported_at) are copies, so
    repeats collapse; merging a batch twice, or batches in any order, gives the
    same table. ``max_by`` combines partially in each map task before the
    shuffle on record_id.
    """
    rows = batch if current is None else current.unionByName(batch)
    cols = [c for c in batch.columns if c != "record_id"]
    return (rows.groupBy("record_id")
            .agg(F.max_by(F.struct(*cols), F.col("reported_at")).alias("_r"))
            .select("record_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))
