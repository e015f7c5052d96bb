"""Toxicity by a classifier chain of linear models over the words of a document."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.llm.storage import stored

# The labelled categories in the order in which the chain predicts them.
CATEGORIES = ("quality", "toxic")
MAX_LABELLED = 20_000
WORDS_PER_CATEGORY = 700
FOLDS = 3
_STEM = 4
_STEPS, _RATE = 150, 0.1


def words(text: str | None) -> set[str]:
    """The words of a text, and their first letters as ``abcd*``: insults are inflected
    and compounded, so that a word itself may be new."""
    found = set(re.findall(r"[^\W\d_]+", (text or "").lower()))
    return found | {w[:_STEM] + "*" for w in found if len(w) > _STEM}


def telling_words(rows: DataFrame, categories: tuple[str, ...], n: int) -> list[str]:
    """For each category, the ``n`` words, of those in three texts or more, whose share of documents differs most, in
    standard errors, between its two classes (ties by word). Empty where a
    category has one class only."""
    total, *ones = rows.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    if not all(0 < (k or 0) < total for k in ones):
        return []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word, in how many texts of a task it is, in all and by category."""
        found = [Counter() for _ in range(len(categories) + 1)]
        for row in (row for batch in batches for row in batch.to_pylist()):
            own = words(row["text"])
            for counter, counts in zip(found, (1, *[row[c] for c in categories])):
                if counts:
                    counter.update(own)
        yield pa.RecordBatch.from_pydict({"word": list(found[0]), "n": list(found[0].values())} | {
            c: [counter[w] for w in found[0]] for c, counter in zip(categories, found[1:])})

    schema = "word string, n bigint, " + ", ".join(f"`{c}` bigint" for c in categories)
    counts = stored(rows.select("text", *categories).mapInArrow(count, schema).groupBy("word")
                    .agg(*[F.sum(c).alias(c) for c in ("n", *categories)]).where("n > 2"), "toxicity_counts")
    found: set[str] = set()
    for c, k in zip(categories, ones):
        share = F.col("n") / F.lit(total)
        spread = F.sqrt(share * (1 - share) * F.lit(1 / k + 1 / (total - k))) + F.lit(1e-9)
        gap = F.abs(F.col(c) / F.lit(k) - (F.col("n") - F.col(c)) / F.lit(total - k))
        found.update(r["word"] for r in counts.orderBy((gap / spread).desc(), "word").limit(n).collect())
    return sorted(found)


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression of ``y`` on the columns of ``x``; the last is the
    constant. The others have a normal prior of variance 1."""
    w = np.zeros(x.shape[1] + 1, dtype=np.float32)
    w[-1] = np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, _STEPS + 1):
        miss = (_probability(x @ w[:-1] + w[-1]) - y).astype(np.float32) / len(y)
        slope = np.append(miss @ x + w[:-1] / len(y), miss.sum())
        m += 0.1 * (slope - m)
        v += 0.001 * (slope * slope - v)
        w = w - _RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


class Chain:
    """Fitted weights per category: the words', the earlier categories', the constant."""

    def __init__(self, vocabulary: list[str], weights: list[np.ndarray]):
        self.places, self.weights = {w: i for i, w in enumerate(vocabulary)}, weights

    def predict(self, text: str | None) -> list[float]:
        at, found = [self.places[w] for w in words(text) & self.places.keys()], []
        for w in self.weights:
            score = w[at].sum() + w[len(self.places):-1] @ np.array(found, dtype=np.float32) + w[-1]
            found.append(float(_probability(score)))
        return found


def fit_chain(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
              max_labelled: int = MAX_LABELLED, folds: int = FOLDS) -> Chain | None:
    """Fit on at most ``max_labelled`` rows of ``labels`` (those with the smallest
    hashes of doc_id) that have every category as 0 or 1. Of several such rows for one
    document, a category counts as 1 where any of them says so.

    A later category learns from probabilities of the earlier ones given by models
    that have not seen the row. None where the rows don't tell the categories apart.
    Spark's driver gets the places of telling words in these rows, not their texts.
    """
    usable = (labels.where(" AND ".join(f"{c} IN (0, 1)" for c in categories))
              .groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories]))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).select("doc_id", *categories)

    rows = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity_sample")
    vocabulary = telling_words(rows, categories, WORDS_PER_CATEGORY)
    if not vocabulary:
        return None
    places = {w: i for i, w in enumerate(vocabulary)}

    @F.pandas_udf("array<int>")
    def located(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [places[w] for w in words(t) & places.keys()])

    table = rows.select("doc_id", *categories, located("text").alias("at")).toArrow().sort_by("doc_id")
    x = np.zeros((len(table), len(vocabulary) + len(categories) - 1), dtype=np.float32)
    for i, at in enumerate(table.column("at")):
        x[i, at.values.to_numpy()] = 1
    fold, weights = np.arange(len(x)) % folds, []
    for k, category in enumerate(categories):
        y, width = table.column(category).to_numpy().astype(np.float32), len(vocabulary) + k
        if k + 1 < len(categories):
            for f in range(folds):
                w = regression(x[fold != f, :width], y[fold != f])
                x[fold == f, width] = _probability(x[fold == f, :width] @ w[:-1] + w[-1])
        weights.append(regression(x[:, :width], y))
    return Chain(vocabulary, weights)


def toxic_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` as column ``row``, the probability p_<category> of each category and ``toxic``.

    A document is toxic where the chain's last category reaches ``threshold``. Null
    texts count as empty. Where nothing can be learned (no labels, one class),
    probabilities are null and no document is toxic.
    """
    chain = fit_chain(documents, labels)

    @F.pandas_udf("array<double>")
    def predict(texts: pd.Series) -> pd.Series:
        return texts.map(chain.predict)

    found = F.lit(None).cast("array<double>") if chain is None else predict("text")
    scored = documents.select(F.struct("*").alias("row"), found.alias("p"))
    return scored.select("row", *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(CATEGORIES)],
                         F.coalesce(F.col("p")[len(CATEGORIES) - 1] >= threshold, F.lit(False)).alias("toxic"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those found toxic."""
    return toxic_documents(documents, labels, threshold).where("NOT toxic").select("row.*")
