"""Clean a corpus and mix its sources: the stages in order, each on what the one before kept.

A stage takes (spark, documents, folder with the other tables) and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlens.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from laborlens.llm.storage import stored
from laborlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    return toxicity.without_toxic(documents, read_table(spark, folder, "labels"))


def drop_exact_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.without_near_duplicates(documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_contaminated(documents, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Every document, those of small sources more than once, with block and order."""
    return mixing.mix_sources(documents)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored before the next stage."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
