"""Near duplicates: documents that share most of their runs of five words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlens.llm.components import components
from laborlens.llm.dart_minhash import mix, signatures
from laborlens.llm.storage import stored

RUN = 5
SIMILARITY = 0.8
# At a similarity of 0.8, all bands miss a pair in 1 of 2,800 cases.
BANDS, ROWS = 20, 5
_AT_ONCE = 500  # texts whose darts are in memory together


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _words(text: Column) -> Column:
    """The hashes of a text's words, without regard to case."""
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of RUN consecutive words in a flat array."""
    out = np.zeros(len(words) - RUN + 1, dtype=np.uint64)
    for i in range(RUN):
        out = mix(out + words[i:i + len(out)])
    return out


def _short(words: np.ndarray) -> np.uint64:
    """The one run of a text with fewer words."""
    return mix(np.array([words.sum(dtype=np.uint64) + np.uint64(len(words))], dtype=np.uint64))[0]


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, words) -> (key, bands): one hash for each band of the signature."""
    parts = (batch.slice(i, _AT_ONCE) for batch in batches for i in range(0, batch.num_rows, _AT_ONCE))
    for batch in parts:
        lists, n = batch.column("words"), batch.num_rows
        ends = np.asarray(lists.offsets, dtype=np.int64)
        words = np.asarray(lists.values).view(np.uint64)[:ends[-1]]
        owner = np.repeat(np.arange(n), np.diff(ends))
        words, ends = words[ends[0]:], ends - ends[0]
        runs, owners = np.empty(0, np.uint64), np.empty(0, np.int64)
        if len(words) >= RUN:
            inside = owner[:len(words) - RUN + 1] == owner[RUN - 1:]
            runs, owners = _runs(words)[inside], owner[:len(inside)][inside]
        short = np.flatnonzero(np.diff(ends) < RUN)
        few = np.array([_short(words[ends[i]:ends[i + 1]]) for i in short], dtype=np.uint64)
        found = signatures(np.concatenate([runs, few]), np.concatenate([owners, short]), n, BANDS * ROWS)
        values = found.view(np.uint64).reshape(n, BANDS, ROWS)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
        for i in range(ROWS):
            band = mix(band + values[:, :, i])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32),
                                                           pa.array(band.reshape(-1).view(np.int64)))],
            ["key", "bands"])


@F.pandas_udf(T.ArrayType(T.LongType()))
def _run_set(words: pd.Series) -> pd.Series:
    """The distinct runs of a text, in order of their hashes."""
    def runs(words: np.ndarray) -> np.ndarray:
        words = np.asarray(words).view(np.uint64)
        found = _runs(words) if len(words) >= RUN else np.array([_short(words)])
        return np.unique(found.view(np.int64))

    return words.map(runs)


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of runs that two sets have in common."""
    common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype=np.float64)
    return pd.Series(common / (a.map(len).to_numpy() + b.map(len).to_numpy() - common))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    a, b = (texts.select(F.col("key").alias(k), F.col("runs").alias(f"runs_{k}")) for k in "ab")
    return (pairs.join(b, "b").join(a, "a").where(_similarity("runs_a", "runs_b") >= SIMILARITY).select("a", "b"))


def _still_apart(shared: DataFrame, classes: DataFrame, by: str) -> DataFrame:
    """The rows of ``shared``, with their texts' classes, of values of ``by`` that are in several classes."""
    at = (shared.join(classes.withColumnRenamed("node", "key"), "key", "left")
          .withColumn("root", F.coalesce("root", "key")))
    several = at.groupBy(by).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return at.join(several.select(by), by)


def _rarest_runs(texts: DataFrame) -> DataFrame:
    """(run, key, size, place): of each text, the rarest fifth of its runs and one more.

    Two texts that share four fifths of their runs also share one of these, as both
    sort their runs in the same order. So texts without one in common need no comparison.
    """
    runs = texts.select("key", F.explode("runs").alias("run"))
    counts = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    ordered = (runs.join(counts, "run").groupBy("key")
               .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs")))
    enough = F.size("runs") - F.ceil(F.size("runs") * SIMILARITY - 1e-9).cast("int") + 1
    return (ordered.select("key", F.size("runs").alias("size"), F.posexplode(F.slice("runs", F.lit(1), enough)).alias("place", "r"))
            .select("r.run", "key", "size", "place"))


def _as_links(classes: DataFrame) -> DataFrame:
    return classes.select(F.col("root").alias("a"), F.col("node").alias("b"))


def _paired(shared: DataFrame, lead: DataFrame) -> DataFrame:
    """Each text with the lead of each of its bands, as (a, b)."""
    return (shared.join(lead.select("band", F.col("key").alias("other")), "band").where("key != other")
            .select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct())


def _paired_by_runs(apart: DataFrame) -> DataFrame:
    """Texts of different classes that may share enough runs, as (a, b).

    Where the first run that two texts share has a place far back among the runs of both,
    they have too many runs that the other lacks. This leaves out the many pairs of texts
    that were changed in different places, without joining them.
    """
    least = SIMILARITY / (1 + SIMILARITY)  # what two texts share, as a part of both their sizes
    early = apart.where(F.col("place") <= F.col("size") * (1 - 2 * least) + 1e-6)  # true of one text of a pair at least
    others = apart.select("run", *[F.col(c).alias(f"other_{c}") for c in ("key", "root", "size", "place")])
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    return (early.join(others, "run")
            .where((F.col("root") != F.col("other_root")) & (left >= (F.col("size") + F.col("other_size")) * least - 1e-6))
            .select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct())


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row (node, root) per distinct text that has near duplicates: its key (the MD5
    of the text) and the smallest key of its class. Classes are closed under similarity.

    Copies count once. Every comparison is of whole texts. First, the texts of a band are
    compared with the one that shares bands with most others, often the original of its
    copies: that joins large groups with a few comparisons per member. Texts that then
    still share a band with another class are compared where they have one of their
    rarest runs in common, which loses no link.
    """
    rows = documents.select(_text_key(F.col("text")).alias("key"), _words(F.col("text")).alias("words"))
    bands = stored(rows.mapInArrow(_bands, "key binary, bands array<bigint>")
                   .select("key", F.explode("bands").alias("band")).distinct(), "near_bands")
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(bands.join(sizes, "band"), "near_shared")
    texts = stored(documents.select(_text_key(F.col("text")).alias("key"), "text")
                   .join(shared.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
                   .select("key", _run_set(_words(F.col("text"))).alias("runs")), "near_runs")
    company = shared.groupBy("key").agg(F.sum("n").alias("company"))
    lead = (shared.join(company, "key").groupBy("band")
            .agg(F.max(F.struct("company", "key")).alias("lead")).select("band", "lead.key"))
    links = stored(_links(_paired(shared, lead), texts), "near_links")
    classes = components(links)

    open_texts = texts.join(_still_apart(shared, classes, "band").select("key").distinct(), "key", "left_semi")
    apart = stored(_still_apart(_rarest_runs(open_texts), classes, "run"), "near_apart")
    links = stored(_links(_paired_by_runs(apart), texts), "near_links")
    return classes if links.isEmpty() else components(links.union(_as_links(classes)))


def _members(documents: DataFrame) -> DataFrame:
    """(doc_id, key, root) of every document."""
    rows = documents.select("doc_id", _text_key(F.col("text")).alias("key"))
    classes = near_duplicate_classes(documents).withColumnRenamed("node", "key")
    return stored(rows.join(classes, "key", "left").withColumn("root", F.coalesce("root", "key")), "near_rows")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class), class_size
    and kept (the document that stands for the class).

    Documents are in one class if a chain of texts joins them in which each two share
    at least 80% of their distinct runs of five words, case and white space aside. A
    text of fewer words is one run. Null texts count as empty, and empty texts are
    copies of each other. A null doc_id is never preferred over another.
    """
    at = _members(documents).select("doc_id", "root")
    sizes = at.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return at.join(sizes, "root").select("doc_id", "class_id", "class_size",
                                         F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class: that with the smallest doc_id, and of rows
    that repeat it the one whose text has the smallest hash. A null doc_id comes last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")))
    kept = _members(documents).groupBy("root").agg(first.alias("k")).select("k.kept_id", "k.kept_key")
    own = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _text_key(F.col("text")).alias("key"))
    return (own.join(kept, (F.col("key") == F.col("kept_key")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["id", "key"]).select("row.*"))
