"""Find and collapse stretches of words that repeat with a period, such as loops of text.

A run is a stretch of words that equals itself shifted by its period and can't be made
longer. By the runs theorem, each run holds a longest Lyndon word, for one of two
opposite orders of the words, that is as long as the period. So every place gives two
periods to try, and each is extended in both directions by longest common extensions:
looked up in suffix trees of the text and of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.dart_minhash import mix

SHORTEST, TIMES = 6, 4
_AT_ONCE = 4 << 20  # bytes of text whose words are in memory together; a longer text is taken alone


class SuffixTree:
    """The suffixes of a list of numbers from 1 up, built from left to right."""

    def __init__(self, word: list[int]):
        self.word = word = [*word, 0]  # the end is smaller than all others
        self.base = base = max(word) + 1
        self.begin, self.end, self.edges = [0], [0], {}
        begin, end, edges, link, n = self.begin, self.end, self.edges, [0], len(word)
        node = at = depth = waiting = 0
        for i, symbol in enumerate(word):
            waiting += 1
            unlinked = 0
            while waiting:
                if not depth:
                    at = i
                key = node * base + word[at]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(begin)
                    begin.append(i), end.append(n), link.append(0)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    span = (end[below] if end[below] < i else i) - begin[below]
                    if depth >= span > 0:
                        node, at, depth = below, at + span, depth - span
                        continue
                    if word[begin[below] + depth] == symbol:
                        depth += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(begin)
                    begin.append(begin[below]), end.append(begin[below] + depth), link.append(0)
                    begin.append(i), end.append(n), link.append(0)
                    begin[below] += depth
                    edges[key], edges[fork * base + symbol] = fork, fork + 1
                    edges[fork * base + word[begin[below]]] = below
                    if unlinked:
                        link[unlinked] = fork
                    unlinked = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth, at = depth - 1, i - waiting + 1

    def tour(self, largest_first: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(rank of each suffix; how much each has in common with the one ranked before it)
        from a walk around the tree. The end of the text stays smallest in both orders."""
        keys = np.fromiter(self.edges, dtype=np.int64, count=len(self.edges))
        below = np.fromiter(self.edges.values(), dtype=np.int64, count=len(self.edges))
        parent, symbol = keys // self.base, keys % self.base
        order = np.lexsort((-symbol % self.base if largest_first else symbol, parent))
        below, first = below[order].tolist(), np.searchsorted(parent[order], np.arange(len(self.begin) + 1)).tolist()
        begin, end, n = self.begin, self.end, len(self.word)
        leaves, common, todo = [], [], [(0, 0, 0)]
        while todo:
            node, depth, shared = todo.pop()
            depth += end[node] - begin[node]
            children = below[first[node]:first[node + 1]]
            if children:
                todo.extend((child, depth, depth) for child in reversed(children[1:]))
                todo.append((children[0], depth, shared))
            else:
                leaves.append(n - depth)
                common.append(shared)
        rank = np.empty(n, dtype=np.int64)
        rank[leaves] = np.arange(n)
        return rank, np.array(common, dtype=np.int32)


class Extensions:
    """How far two suffixes agree: the least of a range of the tour, in constant time."""

    def __init__(self, rank: np.ndarray, common: np.ndarray):
        self.rank, self.least = rank, [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for i in np.unique(level):
            at = level == i
            found[at] = np.minimum(self.least[i][low[at]], self.least[i][high[at] - (1 << i) + 1])
        return found


def _lyndon_lengths(rank: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each place: up to the next smaller suffix."""
    out, waiting = [0] * (len(rank) - 1), []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            start = waiting.pop()
            out[start] = i - start
        waiting.append(i)
    return out


def runs(word: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> np.ndarray:
    """(start, length, period) of every run that has at least ``shortest`` words and
    ``times`` periods, by start, then period. ``times`` is at least 2."""
    n = len(word)
    if n < shortest:
        return np.empty((0, 3), dtype=np.int64)
    codes = np.unique(word, return_inverse=True)[1] + 1
    tree = SuffixTree(codes.tolist())
    rank, common = tree.tour()
    ahead = Extensions(rank, common)
    behind = Extensions(*SuffixTree(codes[::-1].tolist()).tour())
    found = []
    for order in (rank, tree.tour(largest_first=True)[0]):
        at, period = np.arange(n), np.array(_lyndon_lengths(order.tolist()))
        right = ahead.of(at, at + period)
        left = behind.of(n - at, n - at - period)  # suffixes of the reversal: what ends before a place
        found.append(np.stack([at - left, left + period + right, period], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    found = found[(found[:, 1] >= shortest) & (found[:, 1] >= times * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _suspects(codes: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (from, to) outside which no run of four periods can lie.

    Such a run repeats each of its sequences of three words at least twice more. So words
    that lie in no such sequence are left out, whatever else they repeat.
    """
    if len(codes) < SHORTEST:
        return []
    three = np.zeros(len(codes) - 2, dtype=np.uint64)
    for part in (owner, codes, codes[1:], codes[2:]):
        three = mix(three + part[:len(three)].astype(np.uint64) + np.uint64(1))
    _, kind, count = np.unique(three, return_inverse=True, return_counts=True)
    often = (count[kind] >= 3) & (owner[:-2] == owner[2:])
    # A stretch also ends with its text.
    group = np.where(often, owner[:-2] + 1, 0)
    edges = np.flatnonzero(np.diff(group, prepend=0, append=0))
    return [(a, b + 2) for a, b in zip(edges, edges[1:]) if group[a] and b - a >= SHORTEST - 2]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> (doc_id, runs, collapsed)"""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:][:len(texts) + 1]))
        edges = np.flatnonzero(np.diff(ends // _AT_ONCE)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            if a < b:
                yield _searched_texts(batch.column("doc_id").slice(a, b - a), texts.slice(a, b - a))


def _searched_texts(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = [text.split() for text in texts.cast(pa.binary()).to_pylist()]  # of bytes: at ASCII white space alone
    sizes = np.array([len(w) for w in words])
    flat = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    owner, codes = np.repeat(np.arange(len(words)), sizes), flat.indices.to_numpy().astype(np.int64)
    first = np.cumsum(sizes) - sizes
    found = [[] for _ in words]
    for a, b in _suspects(codes, owner):
        text = owner[a]
        found[text].extend(runs(codes[a:b]) + [a - first[text], 0, 0])
    for i, own in enumerate(found):
        if own:
            found[i] = own = sorted(tuple(r.tolist()) for r in own)
            own.sort(key=lambda r: (r[0], r[2]))
            change = np.zeros(len(words[i]) + 1, dtype=np.int64)
            for start, length, period in own:
                change[start + period] += 1
                change[start + length] -= 1
            words[i] = [w for w, inside in zip(words[i], np.cumsum(change).tolist()) if not inside]
    values = np.array([r for own in found for r in own], dtype=np.int64).reshape(-1, 3)
    table = pa.StructArray.from_arrays([pa.array(c) for c in values.T.copy()], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum([len(own) for own in found])]).astype(np.int32)
    collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(offsets), table), collapsed],
                                      ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (start, length and period in words, by start, then
    period) and collapsed: the text, with single spaces, of which each run keeps its first
    period alone.

    A run has at least six words and four periods. Words are what ASCII white space parts.
    A word that several runs hold stays only if it is in the first period of each. A null
    or blank text has no runs and collapses to an empty one. Repeated rows and null ids are
    kept as they are; other columns are not read.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_searched, (
        f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"))


def run_summary(searched: DataFrame) -> DataFrame:
    """The number of runs, the one that repeats most often (the first of equals, then that
    of the shorter period) and digests of all runs and of the collapsed text."""
    longer = F.array_sort("runs", lambda a, b: F.when(a.length * b.period > b.length * a.period, -1)
                          .when(a.length * b.period < b.length * a.period, 1)
                          .when(a.start != b.start, F.when(a.start < b.start, -1).otherwise(1))
                          .otherwise(F.signum(a.period - b.period).cast("int")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    most = F.get(longer, F.lit(0))
    return (searched.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"),
                            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                            F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
