"""One spelling per value and well-formed lists in the postings that analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.columns import skill_items


def one_spelling(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with values of ``column`` that differ by letter case only in their most
    frequent spelling (ties: the smaller one).

    Only spellings that change are joined back, so a very common value has no hot key.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_is")).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(F.lower("_is").alias("_low")).agg(F.min_by("_is", F.struct(-F.col("_n"), "_is")).alias("_best"))
    changes = (counts.join(best, F.lower("_is") == F.col("_low")).where("_is != _best").select("_is", "_best"))
    return (rows.join(changes, F.col(column) == F.col("_is"), "left")
            .withColumn(column, F.coalesce("_best", column)).drop("_is", "_best"))


def clean_postings(postings: DataFrame) -> DataFrame:
    """Every posting with title_category, company and state trimmed and in one spelling.

    Empty values become NULL, a missing company 'Unknown'. Skill lists lose empty items
    and exact repeats; a list without items is NULL. Other columns stay as they are.
    """
    cleaned = postings
    for column in ("title_category", "company", "state"):
        cleaned = cleaned.withColumn(column, F.nullif(F.trim(column), F.lit("")))
    named = F.col("company").isNotNull() & (F.lower("company") != "unknown")
    skills = F.array_join(F.array_distinct(skill_items("extracted_skills")), ", ")
    cleaned = (cleaned.withColumn("company", F.when(named, F.col("company")).otherwise("Unknown"))
               .withColumn("extracted_skills", F.nullif(skills, F.lit(""))))
    for column in ("title_category", "company", "state"):
        cleaned = one_spelling(cleaned, column)
    return cleaned.select(*postings.columns)
