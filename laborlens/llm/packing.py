"""Pack tokenised documents into training sequences without padding or mixed contexts.

Each document is cut into pieces whose lengths are powers of two, the longest first: at
most one of each length, but for any number of the longest. Every piece is a sequence
of its own, so no sequence holds parts of two documents, and sequences of one length
form a bucket from which batches of equal shape are drawn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.llm.storage import stored

LONGEST = 2048
END_ID = 1
_AT_ONCE = 4 << 20  # bytes of text that are tokenised together; a longer text is taken alone
_KNOWN = 1_000_000  # words whose ids a task remembers
_MARK = "\x01"  # stands between words that are tokenised together
_STOP = "([A-Za-z])([.,;:!?])"  # where a sentence or a part of it ends


def binary_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, length) of the pieces of documents of these ``sizes``, in reading order."""
    powers = 2 ** np.arange(longest.bit_length() - 2, -1, -1)
    rest, bit = np.nonzero((sizes % longest)[:, None] & powers)
    whole = np.repeat(np.arange(len(sizes)), sizes // longest)
    owner = np.concatenate([whole, rest])
    length = np.concatenate([np.full(len(whole), longest), powers[bit]])
    order = np.argsort(owner, kind="stable")
    return owner[order], length[order]


class WordIds:
    """The token ids of texts, looked up word by word where the tokenizer allows it."""

    def __init__(self, tokenizer: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Some tokenizers drop white space and never join words across it.
        a, b, ab, mark = self._lists(["a", "b", "ab", _MARK])
        self.by_word = len(mark) == 1 and self._lists([" a \nb", "a b  ", "ab "]) == [a + b, a + b, ab]
        self.mark = mark[0]
        # Many also read a stop as a word of its own, and capitals as small letters: then fewer words are different.
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        stops, normalizer = "ab.ab,ab;ab:ab!ab?ab...", self.tokenizer.normalizer
        apart, joined = self._lists([re.sub(_STOP, r"\1 \2", stops), stops])
        self.stops_apart = self.by_word and apart == joined and not any(re.search(_STOP, token) for token in added)
        self.small = (self.by_word and normalizer is not None and not any(token.isalpha() for token in added)
                      and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase)
        self._learn(pa.array([], pa.string()))

    def _lists(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all units one after another, ids per unit). Words are read many at once."""
        if self.by_word:
            found = np.array(self._lists([f" {_MARK} ".join([*units, ""])])[0], dtype=np.uint32)
            ends = np.flatnonzero(found == self.mark)
            if len(ends) == len(units):  # else a word holds the mark itself
                return np.delete(found, ends), np.diff(ends, prepend=-1) - 1
        lists = self._lists(units)
        return np.array([i for ids in lists for i in ids], dtype=np.uint32), np.array([len(ids) for ids in lists])

    def _learn(self, units: pa.Array, more: bool = False) -> None:
        words = units.to_numpy(zero_copy_only=False).tolist()
        found = [self._encoded(words[i:i + 1_000]) for i in range(0, len(words), 1_000)]
        known = [(self.pool, self.sizes)] if more else [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        self.pool, self.sizes = (np.concatenate(part) for part in zip(*known, *found))
        self.units = pa.concat_arrays([self.units, units]) if more else units

    def _numbers(self, units: pa.Array) -> np.ndarray:
        """Where the ids of the units, which are all different, are kept."""
        numbers = pc.index_in(units, value_set=self.units)
        is_new = pc.is_null(numbers)
        new, n_known = units.filter(is_new), len(self.units)
        if not len(new):
            return numbers.to_numpy()
        if n_known + len(new) > _KNOWN:
            self._learn(units)
            return np.arange(len(units))
        self._learn(new, True)
        numbers = numbers.fill_null(0).to_numpy().astype(np.int64)
        numbers[is_new.to_numpy(zero_copy_only=False)] = np.arange(n_known, len(self.units))
        return numbers

    def ids(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, each with ``end`` behind it; ids per text)."""
        if self.by_word:
            texts = pc.replace_substring(texts, "\n", " ")
            if self.stops_apart:
                texts = pc.replace_substring_regex(texts, _STOP, r"\1 \2")
            units = pc.split_pattern(texts, " ")
            per_text, units = pc.list_value_length(units).to_numpy(), units.flatten()
        else:
            per_text, units = np.ones(len(texts), dtype=np.int64), texts
        units = units.dictionary_encode()
        words = units.dictionary
        if self.small:
            words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        words = words.dictionary_encode()
        used = self._numbers(words.dictionary)[words.indices.to_numpy()][units.indices.to_numpy()]
        used = np.insert(used, np.cumsum(per_text), len(self.sizes))  # the end token is kept behind all others
        pool, sizes = np.append(self.pool, np.uint32(end)), np.append(self.sizes, 1)
        lengths = sizes[used]
        shift = np.repeat((np.cumsum(sizes) - sizes)[used] - (np.cumsum(lengths) - lengths), lengths)
        return (pool[shift + np.arange(len(shift))],
                np.add.reduceat(lengths, np.cumsum(per_text + 1) - per_text - 1))


def _cutting(tokenizer: str, longest: int, end: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordIds(tokenizer), TaskContext.get().partitionId()
        places = np.zeros(longest + 1, dtype=np.int64)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            edges = np.flatnonzero(np.diff(ends // _AT_ONCE)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if a == b:
                    continue
                ids, sizes = words.ids(batch.column("text").slice(a, b - a), end)
                owner, length = binary_pieces(sizes, longest)
                before = np.cumsum(length) - length
                place = np.zeros(len(length), dtype=np.int64)
                for bucket in np.unique(length):
                    own = length == bucket
                    place[own] = places[bucket] + np.arange(own.sum())
                    places[bucket] += own.sum()
                offsets = np.append(before, len(ids)).astype(np.int32) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a).take(pa.array(owner)),
                    "start": before - (np.cumsum(sizes) - sizes)[owner], "length": length.astype(np.int64),
                    "doc_tokens": sizes[owner], "ids": tokens,
                    "part": np.full(len(length), part, dtype=np.int32), "place": place})
    return cut


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID,
                   longest: int = LONGEST) -> DataFrame:
    """One row per piece: doc_id, start (tokens of its document before it), length,
    doc_tokens, sequence_id, offset (its place in the sequence, always 0) and ids (as
    little-endian unsigned 32-bit numbers).

    ``tokenizer_file`` is a file of the tokenizers library; ``end_id`` follows each text.
    ``longest`` must be a power of two. Sequences of one length have consecutive numbers,
    longer ones first, so a batch of equal shape is a range of numbers. A null text counts
    as empty and gives one piece with the end token alone; rows that repeat are packed
    each for itself, and a null doc_id is kept as it is. Other columns are not read.

    The pieces are stored once: numbers follow from how many sequences of each length the
    tasks have written, so no row is moved to be numbered.
    """
    if longest < 2 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = stored(rows.mapInArrow(_cutting(tokenizer, longest, end_id), (
        f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, part int, place bigint")),
        "packed_pieces")

    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("length").agg(F.sum("n").alias("n"))
    longer = F.sum("n").over(Window.orderBy(F.desc("length"))) - F.col("n")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    first = (counts.select("length", "part", earlier.alias("earlier"))
             .join(totals.select("length", longer.alias("longer")), "length")
             .select("length", "part", (F.col("earlier") + F.col("longer")).alias("first")))
    # A few rows for each task that has written pieces, however many these are.
    return pieces.join(F.broadcast(first), ["length", "part"]).select(
        "doc_id", "start", "length", "doc_tokens", (F.col("first") + F.col("place")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"), "ids")
