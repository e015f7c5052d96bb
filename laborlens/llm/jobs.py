"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm import (collocations, decontamination, exact_dedup, language_model, mixing, near_dedup, packing,
                           toxicity, web_archive)
from laborlens.llm import repeated_passages as passages
from laborlens.llm import token_counts as counts
from laborlens.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, and how many share it."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mixture in which small sources weigh more than their size."""
    sizes = read_table(spark, folder, "documents").select("doc_id", "source", mixing.n_tokens(F.col("text")).alias("n"))
    mixed = mixing.mix_sources(sizes, tokens=F.col("row.n"))
    return mixed.select("doc_id", "source", "mix_tokens", "mix_pass", "mix_block", "mix_order")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each toxicity category per document, and which ones are toxic."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.toxic_documents(documents, labels)
    return scored.select("row.doc_id", *[f"p_{c}" for c in toxicity.CATEGORIES], "toxic")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages packed into web archives and read back: one row per record."""
    return web_archive.archived_pages(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, for the tokenizer in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return counts.token_counts(read_table(spark, folder, "documents"), model)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model trained on six in seven of them."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    cut = passages.without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go: one row per piece, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
