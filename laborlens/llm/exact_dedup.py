"""Exact duplicates: documents whose texts differ in white space at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of ASCII white space that are not already one single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def exact_duplicates(documents: DataFrame, fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: the document that stands for its text, and the group's size.

    Texts are grouped by a 128-bit ``fingerprint`` and, inside it, by their bytes,
    so texts that merely share a fingerprint stay apart. Copies are counted before
    the shuffle: a text that fills a third of the table costs one row per task.
    Rows find their group again by fingerprint and SHA-256, without their text.

    Returns doc_id, keep_id (smallest doc_id of the group), group_size, kept and
    text_sha256. Null texts count as empty. A null doc_id is never preferred over
    another; a group with null ids alone has keep_id null and keeps its rows.
    Rows that repeat an id and a text stay or go together.
    """
    text = normalised(F.col("text"))
    rows = documents.select("doc_id", text.alias("body")).withColumn("print", fingerprint(F.col("body")))
    sha = F.sha2("body", 256).alias("text_sha256")
    groups = (rows.groupBy("print", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("print", sha, "keep_id", "group_size"))
    return (rows.select("doc_id", "print", sha).join(groups, ["print", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text: that with the smallest doc_id.

    Rows that repeat both id and text are reduced to one as well.
    """
    kept = (exact_duplicates(documents).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")).distinct())
    own = F.sha2(normalised(documents["text"]), 256)
    rows = documents.select(F.struct("*").alias("row"), documents["doc_id"].alias("id"), own.alias("sha256"))
    return (rows.join(kept, rows["id"].eqNullSafe(kept["kept_id"]) & (rows["sha256"] == kept["kept_sha256"]),
                      "left_semi")
            .dropDuplicates(["id", "sha256"]).select("row.*"))
