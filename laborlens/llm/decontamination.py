"""Find benchmark items in documents: BM25 search with every passage of every document."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKS = 64
_K1, _B = 1.2, 0.75
_RUN = 3
_HITS = "array<struct<item_id: bigint, score: double, question: double, answer: double>>"


def words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def parts(text: str) -> tuple[list[str], list[str]]:
    """Question and answer of an item: its last sentence answers what stands before."""
    sentences = [w for w in map(words, re.split(r"(?<=[.?!])\s+|\n+", text)) if w]
    return [w for s in sentences[:-1] for w in s] or sentences[-1], sentences[-1]


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of a part's runs of three words that a passage has too."""
    n = min(_RUN, len(part))
    runs = lambda w: set(zip(*[w[i:] for i in range(n)]))
    own = runs(part)
    return len(own & runs(passage)) / len(own)


class Statistics(NamedTuple):
    n_items: int
    mean_length: float
    frequencies: Counter  # of each word, the number of items with it


def statistics(items: list[tuple[int, str]]) -> Statistics:
    """What BM25 needs to know of all items; those without words don't count."""
    bags = [b for _, t in items if (b := Counter(words(t)))]
    return Statistics(len(bags), sum(b.total() for b in bags) / max(1, len(bags)), Counter(t for b in bags for t in b))


class ItemIndex:
    """An inverted index of items with the largest impact of each term per block of items.

    The impact of a term is its BM25 weight in the item as a share of the item's total,
    so a passage with all words of an item scores 1. Word frequencies and the mean length are
    those of ``benchmark``, all items that these are part of.
    """

    def __init__(self, items: list[tuple[int, str]], benchmark: Statistics | None = None):
        items = [(i, t) for i, t in items if words(t)]
        bags = [Counter(words(t)) for _, t in items]
        lengths = [sum(b.values()) for b in bags]
        n_items, mean, frequencies = benchmark or statistics(items)
        df = {t: frequencies[t] for b in bags for t in b}
        self.items = [(i, *parts(t)) for i, t in items]
        self.longest = max(lengths, default=1)
        self.block = max(1, math.ceil(len(items) / _BLOCKS))
        self.terms = {t: k for k, t in enumerate(df)}
        self.bounds = np.zeros((len(df), _BLOCKS), dtype=np.float32)
        self.postings: list[list[tuple[int, float]]] = [[] for _ in df]
        for d, (bag, length) in enumerate(zip(bags, lengths)):
            idf = {t: math.log(1 + (n_items - df[t] + 0.5) / (df[t] + 0.5)) for t in bag}
            raw = {t: idf[t] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length / mean)) for t, n in bag.items()}
            total = sum(raw.values())
            for t, w in raw.items():
                k = self.terms[t]
                self.postings[k].append((d, w / total))
                self.bounds[k, d // self.block] = max(self.bounds[k, d // self.block], w / total)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items that score at least ``least``, by block-max WAND."""
        lists = [[self.postings[t], 0, float(self.bounds[t].max()), self.bounds[t]] for t in terms]
        found, end = [], len(self.items)
        here = lambda x: x[0][x[1]][0] if x[1] < len(x[0]) else end

        def forward(x: list, item: int) -> None:
            while here(x) < item:
                x[1] += 1

        while True:
            lists.sort(key=here)
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += x[2]
                if bound >= least - 1e-5:
                    pivot = k
                    break
            if pivot is None or (item := here(lists[pivot])) == end:
                return found
            while pivot + 1 < len(lists) and here(lists[pivot + 1]) == item:
                pivot += 1
            block = item // self.block
            if sum(float(x[3][block]) for x in lists[:pivot + 1]) < least - 1e-5:
                # No item of this block before the next list's can do it.
                beyond = min((block + 1) * self.block, here(lists[pivot + 1]) if pivot + 1 < len(lists) else end)
                for x in lists[:pivot + 1]:
                    forward(x, beyond)
            elif here(lists[0]) == item:
                score = sum(x[0][x[1]][1] for x in lists[:pivot + 1])
                if score >= least:
                    found.append((item, score))
                for x in lists[:pivot + 1]:
                    x[1] += 1
            else:
                for x in lists[:pivot]:
                    forward(x, item)

    def hits(self, tokens: list[str], least: float, least_overlap: float) -> list[tuple[int, float, float, float]]:
        """Items found in the words of a text. Passages are twice as long as the longest item
        and overlap by half, so each occurrence lies within one of them."""
        if not tokens or not self.items:
            return []
        step, n = self.longest, len(self.terms)
        ids = np.fromiter(map(self.terms.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        known = np.flatnonzero(ids >= 0)
        chunk_terms = np.unique(known // step * n + ids[known])  # each term once in each half passage
        chunks, terms = np.divmod(chunk_terms, n)
        sums = np.zeros((len(tokens) // step + 2, self.bounds.shape[1]), dtype=np.float32)
        starts = np.flatnonzero(np.diff(chunks, prepend=-1))
        if len(starts):
            sums[chunks[starts]] = np.add.reduceat(self.bounds[terms], starts, axis=0)
        best: dict[int, tuple] = {}
        for k in np.flatnonzero((sums[:-1] + sums[1:]).max(axis=1) >= least - 1e-3):
            here = np.unique(terms[np.searchsorted(chunks, k):np.searchsorted(chunks, k + 2)])
            if self.bounds[here].sum(axis=0).max() < least - 1e-3:
                continue  # no block of items has one that can reach the score
            passage = tokens[k * step:(k + 2) * step]
            for d, score in self.search(list(here), least):
                item, question, answer = self.items[d]
                q, a = overlap(question, passage), overlap(answer, passage)
                if min(q, a) >= least_overlap and score > best.get(item, (0, 0))[1]:
                    best[item] = (item, score, q, a)
        return list(best.values())


def item_indexes(items: list[tuple[int, str]]) -> list[ItemIndex]:
    """Indexes of items of similar length, at most four times that of the shortest, lest a
    long item makes the passages too wide for short ones."""
    groups: dict[int, list[tuple[int, str]]] = {}
    for item in items:
        groups.setdefault((len(words(item[1])).bit_length() + 1) // 2, []).append(item)
    whole = statistics(items)
    return [ItemIndex(group, whole) for _, group in sorted(groups.items())]


def _searching(indexes: list[ItemIndex], least: float, least_overlap: float):
    names = ("item_id", "score", "question", "answer")

    def hits(text: str | None) -> list[dict]:
        tokens, best = words(text), {}
        for hit in (h for index in indexes for h in index.hits(tokens, least, least_overlap)):
            best[hit[0]] = max(best.get(hit[0], hit), hit)
        return [dict(zip(names, best[i])) for i in sorted(best)]

    @F.pandas_udf(_HITS)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(hits)

    return search


def benchmark_hits(text: Column, benchmark: DataFrame, least: float = 0.7, least_overlap: float = 0.5) -> Column:
    """The items of ``benchmark`` (item_id, text) that a text contains, as an array.

    An item is found where a passage reaches a BM25 score of ``least`` (1: all of its
    words) and has the share ``least_overlap`` of the three-word runs of both its
    question and its answer. Null and blank texts and items have no hits; items that
    share an item_id count as one. Every task holds the whole benchmark, which is small
    beside the documents.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    indexes = item_indexes([tuple(r) for r in items.orderBy("item_id", "text").collect()])
    return _searching(indexes, least, least_overlap)(text)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question, answer) for each item found in a document."""
    hits = documents.select("doc_id", benchmark_hits(F.col("text"), benchmark).alias("hits"))
    return hits.select("doc_id", F.explode("hits").alias("h")).select("doc_id", "h.*")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item."""
    rows = documents.select(F.struct("*").alias("row"), benchmark_hits(F.col("text"), benchmark).alias("hits"))
    return rows.where(F.size("hits") == 0).select("row.*")
