"""Scans of the input tables and of CSV extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlens import schemas


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``folder`` (one file or directory per table)."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, location: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a whole table under a declared schema.

    The schema is applied at the scan, so Catalyst prunes columns and pushes
    filters into the Parquet reader; nothing is inferred from the data.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known input tables by name from ``folder``."""
    return load_table(spark, table_path(folder, name, fmt), schemas.TABLES.get(name), fmt)


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several input tables; all known tables when ``names`` is None."""
    return {n: read_table(spark, folder, n, fmt) for n in (names or schemas.TABLES)}


def load_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV extract or lookup under a declared schema.

    LF and CRLF line ends are both accepted: Spark's CSV reader splits on either,
    and a trailing carriage return is stripped from the last field of each line.
    """
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("mode", "FAILFAST")
          .option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    last = schema.fieldNames()[-1]
    if isinstance(schema[last].dataType, T.StringType):
        df = df.withColumn(last, F.regexp_replace(F.col(last), "\r$", ""))
    return df


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_columns) for each named table.

    Each count is a plain ``count``, which the Parquet reader answers from
    file footers without decoding any column.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(spark: SparkSession, tables: dict[str, DataFrame], views: dict[str, DataFrame]) -> None:
    """Register tables and views as temporary views under their names, replacing
    earlier definitions. Registration is lazy: nothing runs until a query does."""
    for name, df in {**tables, **views}.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], views: dict[str, DataFrame],
                   query: str) -> DataFrame:
    """Answer ad-hoc SQL over the registered tables and views; Catalyst inlines the
    views, so filters and column pruning still reach the table scans."""
    register_views(spark, tables, views)
    return spark.sql(query)
