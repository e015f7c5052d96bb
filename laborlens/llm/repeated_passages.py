"""Remove passages that also occur elsewhere, in the same document or in another one.

Every stretch of ``length`` bytes that starts anywhere else as well is found, without
comparing all of them: each belongs to the smallest byte pattern near its start, its
anchor, and equal stretches have equal anchors. So stretches are grouped around
anchors. A group of stretches that recurs as a whole is settled at once; only where a
repeat begins or ends are single stretches looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlens.llm.dart_minhash import mix
from laborlens.llm.storage import stored

LENGTH = 400
_NEAR = 128  # an anchor lies within so many bytes after the start of a stretch
_PART = 1 << 20  # starts that are worked on at once
_BASE = 0x9E3779B97F4A7C15


class Hashes:
    """Hashes of any stretch of some bytes, from sums over their beginnings."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        values = mix(np.arange(1, 257, dtype=np.uint64))[data] * np.multiply.accumulate(powers)[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start]).view(np.int64)


def _groups(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first start, last start, hash near the anchor, hash of all) of each group of stretches."""
    near, n = min(_NEAR, length - 7), len(data) - length + 1
    grams = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))[:n + near - 1]
    keyed = (mix(grams.astype(np.uint64)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keyed) // near) * near, np.iinfo(np.uint64).max)
    padded[:len(keyed)] = keyed
    rows = padded.reshape(-1, near)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchors = (np.minimum(behind[:n], ahead[near - 1:near - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], n) - 1
    hashes = Hashes(data)
    return first, last, hashes.of(anchors[first], length - near + 1), hashes.of(first, last - first + length)


def _grouping(length: int):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                data = np.frombuffer(text.as_py(), dtype=np.uint8)
                for at in range(0, len(data) - length + 1, _PART):
                    first, last, anchor, whole = _groups(data[at:at + _PART + length - 1], length)
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array([key.as_py()] * len(first), pa.binary()), "first": first + at, "last": last + at,
                        "anchor": anchor, "whole": whole})
    return group


def _single(length: int):
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(text, groups) -> the hash of each of the groups' stretches."""
        for batch in batches:
            for text, groups in zip(batch.column("text"), batch.column("groups")):
                data, hashes, base = np.frombuffer(text.as_py(), dtype=np.uint8), None, 0
                for g in sorted(groups.as_py(), key=lambda g: g["first"]):
                    if hashes is None or g["last"] >= base + _PART:
                        base = g["first"]
                        hashes = Hashes(data[base:base + 2 * _PART + length])
                    starts = np.arange(g["first"], g["last"] + 1)
                    n = len(starts)
                    yield pa.RecordBatch.from_pydict({
                        "anchor": np.full(n, g["anchor"]), "whole": np.full(n, g["whole"]),
                        "place": (starts - g["first"]).astype(np.int32), "stretch": hashes.of(starts - base, length)})
    return single


@F.pandas_udf(T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.BinaryType()))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Take the bytes of all spans (start, end) out of the texts."""
    out = []
    for text, found in zip(texts, spans):
        if found is None or not len(found):
            out.append((0, 0, text))
            continue
        change = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(change, [s["start"] for s in found], 1)
        np.add.at(change, [s["end"] for s in found], -1)
        gone = np.cumsum(change[:-1]) > 0
        runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
        out.append((int(gone.sum()), runs, np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()))
    return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes)
    and kept (the bytes left, in order).

    A byte goes if a stretch of ``length`` bytes around it also starts anywhere else in
    the table; overlaps count. All copies go, the first one too. Texts are UTF-8, null
    ones empty; texts shorter than ``length`` stay whole.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select("doc_id", text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    groups = stored(rows.select("key", "text").where(F.length("text") >= length).mapInArrow(
        _grouping(length), "key binary, first bigint, last bigint, anchor bigint, whole bigint"), "passage_groups")
    one = F.struct("key", "first", "last")
    kinds = groups.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one"))
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    kinds = stored(kinds.join(shared.select("anchor", "kinds"), "anchor"), "passage_kinds")

    # Where an anchor has groups of several kinds, their stretches are compared one by one.
    group = F.struct("one.first", "one.last", "anchor", "whole")
    mixed = kinds.where("kinds > 1").groupBy("one.key").agg(F.collect_list(group).alias("groups"))
    texts = rows.select("key", "text").join(mixed, "key").dropDuplicates(["key"]).select("text", "groups")
    single = stored(texts.mapInArrow(_single(length), "anchor bigint, whole bigint, place int, stretch bigint"),
                    "passage_stretches")
    again = single.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    places = (single.join(again, ["anchor", "stretch"]).groupBy("anchor", "whole")
              .agg(F.collect_set("place").alias("places")))

    every = F.array(F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end")))
    some = F.transform("places", lambda p: F.struct((F.col("first") + p).alias("start"),
                                                    (F.col("first") + p + length).alias("end")))
    # Only recurring groups are looked up, in one join, which Spark splits where a passage is very common.
    recurring = stored(kinds.select("anchor", "whole", "n").join(places, ["anchor", "whole"], "left")
                       .where("n > 1 OR places IS NOT NULL"), "passage_places")
    found = (groups.join(recurring, ["anchor", "whole"])
             .select("key", F.explode(F.when(F.col("n") > 1, every).otherwise(some)).alias("span")))
    spans = found.groupBy("key").agg(F.collect_set("span").alias("spans"))
    cut = _cut(F.col("text"), F.col("spans"))
    return (rows.join(spans, "key", "left").select("doc_id", F.length("text").cast("bigint").alias("n_bytes"), cut.alias("c"))
            .select("doc_id", "n_bytes", "c.*"))
