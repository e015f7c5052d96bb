"""Frequent phrases whose words belong together, per language.

The texts are dealt into a fixed number of shards. A phrase that is frequent overall has
its share of occurrences in one shard at least, so each shard is mined for all phrases
that reach a lowered count, by growing length: a longer phrase is counted only where both
phrases it is made of have reached that count. What any shard has found, and what can still
be frequent overall, is then counted exactly over all texts.

Mining works with hashes, and tasks know what was found as a bitmap of fixed size. Both
can only let too many phrases through, which the exact count sorts out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.llm.dart_minhash import mix
from laborlens.llm.storage import stored

SUPPORT = 30
LONGEST = 4
TOP = 2_000
NO_LANGUAGE = "und"
SHARDS = 8
# A phrase's number has its hash in the upper 45 bits, then its shard, then zeros, which take no room in a shuffle.
_SHARD_AT, _HASH_AT = 16, 19
FILTER_BITS = 27  # a bitmap takes 16 MB, however large the corpus is
_SCALE = 2_000_000
_BLOCK = 15  # bits of a position inside one piece of the bitmap, as Spark builds them
_AT_ONCE = 1 << 20  # bytes of text that are counted together
_TABLE = bytes(0x20 if c == 0x09 else 0x0A if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c
               for c in range(256))


class _Words:
    """The words of some texts: exact numbers, hashes and the piece of text that each is in."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0])
        raw = texts.buffers()[2].slice(int(offsets[0]), size).to_pybytes() if size else b""
        data, first = np.frombuffer(raw.translate(_TABLE), dtype=np.uint8), offsets[:-1] - offsets[0]
        inside = (data != 0x20) & (data != 0x0A)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[first[first < len(data)]] = inside[first[first < len(data)]]
        starts = np.flatnonzero(begins)
        owner = np.searchsorted(first, starts, side="right") - 1
        self.piece = np.cumsum(data == 0x0A, dtype=np.int32)[starts] + owner
        ends = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(ends), pa.py_buffer(data[inside].tobytes())]).dictionary_encode()
        self.words, codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
        langs = langs.dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy().astype(np.int64)[owner]
        self.owner, self.codes = owner, codes
        self.ids = codes * len(self.langs) + self.lang
        hashes = [pd.util.hash_array(np.append(v.to_numpy(zero_copy_only=False), ""), categorize=False)[:-1]
                  for v in (self.words.cast(pa.string()), self.langs)]
        self.hashes = mix(hashes[0][codes] + mix(hashes[1])[self.lang])

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, whether a phrase of so many words starts at each word, its hash), by length."""
        hashes, fits = self.hashes, np.ones(len(self.hashes), dtype=bool)
        for length in range(1, LONGEST + 1):
            if length > 1:
                fits = self.piece[length - 1:] == self.piece[:max(len(self.piece) - length + 1, 0)]
                hashes = mix(hashes[:len(fits)] * np.uint64(3) + self.hashes[length - 1:])
            yield length, fits, hashes & ~np.uint64((1 << _HASH_AT) - 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
        edges = np.flatnonzero(np.diff(ends // _AT_ONCE)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            if a < b:
                yield batch.slice(a, b - a)


def _position(keys: np.ndarray) -> np.ndarray:
    """Where a phrase stands in the bitmap; shards have different places for it."""
    return (keys >> np.uint64(64 - FILTER_BITS)) ^ ((keys >> np.uint64(_SHARD_AT) & np.uint64(SHARDS - 1)) << np.uint64(FILTER_BITS - 4))


def _known(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _position(keys).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _mining(length: int, shorter) -> Callable:
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases of ``length`` words per shard, with the shard in their hashes."""
        for batch in _slices(batches):
            words = _Words(batch.column("lang"), batch.column("text"))
            shard = batch.column("shard").to_numpy().astype(np.uint64)[words.owner] << np.uint64(_SHARD_AT)
            before = None
            for n, fits, keys in words.phrases():
                keys = keys | shard[:len(keys)]
                if n == length:
                    break
                before = keys
            if before is not None:
                known = _known(shorter.value, before)
                fits = fits & known[:len(fits)] & known[1:len(fits) + 1]
            found, count = np.unique(keys[fits], return_counts=True)
            yield pa.RecordBatch.from_pydict({"phrase": found.view(np.int64), "n": count})
    return mine


def _counting(candidates) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(lang, phrase, n_words, n) of all candidates; all words of a language as phrase ''."""
        for batch in _slices(batches):
            words = _Words(batch.column("lang"), batch.column("text"))
            total = np.bincount(words.lang, minlength=len(words.langs))
            yield pa.RecordBatch.from_pydict({"lang": words.langs, "phrase": [""] * len(total),
                                              "n_words": np.zeros(len(total), np.int32), "n": total})
            ids = known = None
            for length, fits, keys in words.phrases():
                fits = fits & _known(candidates.value, keys)
                if length == 1:
                    exact = words.ids
                else:  # two numbers that stand for the phrase without its last word, and for that word
                    fits = fits & known[:len(fits)] & known[1:len(fits) + 1]
                    exact = ids[:len(fits)] * len(words.words) + words.codes[length - 1:]
                at = np.flatnonzero(fits)
                _, first, kind, n = np.unique(exact[at], return_index=True, return_inverse=True, return_counts=True)
                ids, known = np.zeros(len(fits), dtype=np.int64), fits
                ids[at] = kind
                first = at[first]
                parts = [words.words.take(pa.array(words.codes[first + i])) for i in range(length)]
                yield pa.RecordBatch.from_pydict({
                    "lang": words.langs.take(pa.array(words.lang[first])),
                    "phrase": pc.binary_join_element_wise(*parts, b" ").cast(pa.string()),
                    "n_words": np.full(len(first), length, dtype=np.int32), "n": n})
    return count


def _bitmaps(mined: DataFrame, support: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the phrases that shards have found: with the shard, and for any shard.

    A phrase below the lowered count in every shard has fewer than ``support`` occurrences. So
    has one that stays below it even if all shards that haven't found it just missed the count.
    """
    lowered = (support - 1) // SHARDS + 1
    found = mined.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= lowered)
    most = F.sum("n") + (SHARDS - F.count(F.lit(1))) * (lowered - 1)
    hopeful = (found.groupBy(F.expr(f"phrase & ~{SHARDS - 1 << _SHARD_AT}L").alias("any_shard"))
               .agg(F.collect_list("phrase").alias("shards"), most.alias("most")).where(F.col("most") >= support))
    high, width = 64 - FILTER_BITS, FILTER_BITS - 4
    own = F.transform("shards", lambda p: F.struct(F.lit(0).alias("kind"), F.shiftrightunsigned(p, high).bitwiseXOR(
        F.shiftleft(F.shiftrightunsigned(p, _SHARD_AT).bitwiseAND(SHARDS - 1), width)).alias("at")))
    any_shard = F.struct(F.lit(1).alias("kind"), F.shiftrightunsigned("any_shard", high).alias("at"))
    placed = hopeful.select(F.explode(F.concat(own, F.array(any_shard))).alias("p"))
    blocks = (placed.groupBy("p.kind", F.expr(f"shiftright(p.at, {_BLOCK})").alias("block"))
              .agg(F.bitmap_construct_agg(F.expr(f"p.at & {(1 << _BLOCK) - 1}")).alias("bits")))
    out = np.zeros((2, 1 << (FILTER_BITS - _BLOCK), 1 << (_BLOCK - 3)), dtype=np.uint8)
    for row in blocks.collect():  # at most 2 x 16 MB, whatever was found
        out[row["kind"], row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out[0].reshape(-1), out[1].reshape(-1)


def frequent_phrases(documents: DataFrame, support: int = SUPPORT) -> DataFrame:
    """(lang, phrase, n_words, n) of all phrases of up to four words with at least
    ``support`` occurrences in their language; the number of all words as phrase ''."""
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int").alias("shard")
    rows = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), shard)
    context = documents.sparkSession.sparkContext
    candidates, shorter = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8), None
    for length in range(1, LONGEST + 1):
        mined = rows.mapInArrow(_mining(length, shorter), "phrase bigint, n bigint")
        own, any_shard = _bitmaps(mined, support)
        if shorter:
            shorter.unpersist()
        shorter, candidates = context.broadcast(own), candidates | any_shard
    shorter.unpersist()
    counted = rows.select("lang", "text").mapInArrow(_counting(context.broadcast(candidates)),
                                                     "lang string, phrase string, n_words int, n bigint")
    return (counted.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | (F.col("phrase") == "")))


def _exact(c: Column) -> Column:
    """A count whose products may be longer than 64 bits."""
    return c.cast("decimal(19,0)")


def _parts(words: Column, n_words: Column) -> Column:
    """Each way to cut a phrase in two."""
    return F.transform(F.sequence(F.lit(1), n_words - 1), lambda k: F.struct(
        k.alias("cut"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice(words, k + 1, n_words - k), " ").alias("rest")))


def _inside(words: Column, n_words: Column) -> Column:
    """All shorter phrases of at least two words inside a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), n_words - 1), lambda size: F.transform(
        F.sequence(F.lit(1), n_words - size + 1), lambda i: F.array_join(F.slice(words, i, size), " "))))


def collocations(documents: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its occurrences), l and r
    (those of its two parts), n (all words of the language) and score.

    A phrase has two to four words inside one piece of text between punctuation marks or line
    ends, and at least ``support`` occurrences. Its score is 2,000,000 * a / (l + r), rounded
    down, at the cut where that is lowest (the first of equals). A phrase goes if a longer one
    holds it in at least 80% of its occurrences. Ties in score go to the more frequent phrase,
    then to the smaller one by bytes.

    A null language counts as 'und', a null text as empty; texts of repeated rows count as
    often as they come. Only doc_id, lang and text are read.
    """
    frequent = stored(frequent_phrases(documents, support), "frequent_phrases")
    counts = frequent.where("n_words > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    phrases = frequent.where("n_words > 1")

    inner = (phrases.where("n_words > 2").select("lang", "n", F.explode(_inside(words, F.col("n_words"))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    own = (phrases.join(inner, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * _exact(F.col("longer")) < 80 * _exact(F.col("n")))))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), F.explode(_parts(words, F.col("n_words"))).alias("c"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr(f"CAST({_SCALE} AS DECIMAL(19,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    weakest = (cuts.select("lang", "phrase", "a", "c.*").join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (weakest.select("lang", "phrase", "a", "w.l", "w.r", "w.score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    total = frequent.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return (ranked.join(total, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
