"""Mix the sources of a corpus to tempered weights.

Each source's weight is its share of tokens raised to an exponent, normalised. The
exponent comes from a bisection; the weights are then realised with whole
documents, in blocks that each hold the sources in those proportions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.llm.storage import stored

_ORDER_BITS = 14  # a source's documents are put in order in 2**14 buckets
_STEPS = 30
_ADDED = ("mix_tokens", "mix_pass", "mix_block", "mix_order")


def n_tokens(text: Column) -> Column:
    """Runs of non-space characters; at least 1, so that no document is free."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def mixing_exponent(sources: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None) -> float:
    """The exponent for a table of sources with their ``tokens``.

    With ``target_entropy``, a share (0 to 1) of the largest possible entropy: the
    exponent whose weights have it. Without: the flattest mixture, from 0 (all
    sources alike) to 1 (as they are), that repeats no source more than
    ``max_repeats`` times as often as the one repeated least.
    """
    total, largest, smallest, n = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"),
                                              F.count(F.lit(1))).first()
    if n < 2:
        return 1.0
    share = F.col("tokens") / F.lit(total)

    def too_flat(exponent: float) -> bool:
        if target_entropy is None:
            return (largest / smallest) ** (1 - exponent) > max_repeats
        power = F.pow(share, F.lit(exponent))
        norm, moment = sources.agg(F.sum(power), F.sum(power * F.log(share))).first()
        return math.log(norm) - exponent * moment / norm > target_entropy * math.log(n)

    low, high = 0.0, 1.0 if target_entropy is None else 16.0
    if not too_flat(low):
        return low
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(documents: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None,
                budget_tokens: int | None = None, block_tokens: int = 1_000_000, seed: int = 0,
                tokens: Column | None = None) -> DataFrame:
    """The documents of a mixture of ``budget_tokens``, once per use.

    A source is used in passes over all its documents in one pseudo-random order;
    the last pass ends with the document that reaches the source's part of the
    budget. Without a budget the mixture is the smallest that uses every document.
    Uses are dealt over blocks of about ``block_tokens``, each with the sources in
    the mixture's proportions and in a new order.

    Returns the columns of ``documents`` and mix_tokens, mix_pass (0, 1, ...),
    mix_block and mix_order (order within the block); columns that ``documents`` has
    under these names, from an earlier mixture say, are replaced. Null sources count as one
    source with an empty name, a text without tokens as one token. Repeated rows
    are separate documents. No rows give no rows. With ``tokens``, an expression over
    ``row``, documents need no text.

    Only per-source and per-bucket totals are gathered by source. The order within
    a source is cut into buckets, so a source with a third of all rows is summed up
    by thousands of tasks.
    """
    order = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = (documents.select(F.struct("*").alias("row"))
            .select("row", F.coalesce("row.source", F.lit("")).alias("source"),
                    (n_tokens(F.col("row.text")) if tokens is None else tokens).alias("tokens"), order.alias("order"))
            .withColumn("bucket", F.shiftrightunsigned("order", 64 - _ORDER_BITS)))
    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("tokens").alias("tokens")), "mix_buckets")
    sources = stored(buckets.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix_sources")
    exponent = mixing_exponent(sources, max_repeats, target_entropy) if not sources.isEmpty() else 1.0

    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm, uses_all = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    budget = budget_tokens or math.ceil((norm or 0) * (uses_all or 0))
    n_blocks = max(1, math.ceil(budget / block_tokens))
    # Rounded up, lest a rounding error costs the last document of a source.
    part = F.ceil(power / F.lit(norm or 1.0) * F.lit(float(budget)) - F.lit(1e-6)).alias("part")
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("bucket")) - F.col("tokens")
    starts = (buckets.withColumn("before", before).drop("tokens")
              .join(sources.select("source", F.col("tokens").alias("whole"), part), "source"))

    in_bucket = Window.partitionBy("source", "bucket").orderBy("order", "tokens").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.sum("tokens").over(in_bucket) - F.col("tokens")
    passes = F.ceil((F.col("part") - F.col("start")) / F.col("whole")).cast("int")
    at = F.col("mix_pass") * F.col("whole") + F.col("start")
    return (rows.join(starts, ["source", "bucket"]).withColumn("start", start)
            .withColumn("passes", passes).where("passes > 0")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)))
            .select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c.lower() not in _ADDED],
                    F.col("tokens").alias("mix_tokens"), "mix_pass",
                    F.floor(at / F.col("part") * n_blocks).cast("int").alias("mix_block"),
                    F.xxhash64(F.col("order"), F.col("mix_pass")).alias("mix_order")))
