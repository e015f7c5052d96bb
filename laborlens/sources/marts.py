"""Publishing view results as the tables a dashboard reads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _publish_one(spark: SparkSession, name: str, df: DataFrame, path: str, fmt: str,
                 prefix: str) -> tuple[str, int, int]:
    mart = f"{prefix}{name}"
    location = f"{path.rstrip('/')}/{mart}"
    seen = Observation(mart)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(location)
    stored = spark.read.format(fmt).load(location)
    n_stored = stored.count()
    n_written = seen.get["rows"]
    if n_stored != n_written:
        raise RuntimeError(f"{mart}: wrote {n_written} rows but read back {n_stored}")
    return mart, int(n_stored), len(stored.columns)


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], path: str, fmt: str = "parquet",
                  prefix: str = "dim_", parallel: int = 4) -> DataFrame:
    """Write each result as table ``prefix + name`` under ``path``, replacing any
    earlier content, read it back and check its row count.

    The count of written rows is observed during the write itself (one pass
    over each result), then compared with a count of the stored table. The
    tables are independent, so up to ``parallel`` of them are written at once
    (Spark schedules jobs submitted from several threads side by side). Returns
    one row per table, in the order given: (mart, rows, columns).
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_publish_one, spark, name, df, path, fmt, prefix) for name, df in marts.items()]
        written = [f.result() for f in futures]
    return spark.createDataFrame(written, "mart string, rows bigint, columns int")
