"""Token counts of whole texts by a transducer compiled from a BPE vocabulary.

Reading one character moves the transducer from state to state and changes the number
of tokens so far. A state knows, for every place where a longer token may still begin,
the tokens up to there. States and transitions are made when first met, so only the
part of the machine that the texts use exists.

A chunk of a text is summed up without what stands before it: the text up to its first
word boundary, the tokens between, and the text after its last one. Such sums compose
in any grouping, so chunks of a long text can be counted separately.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = 1 << 16
# A word with the spaces before it. No piece has a space behind a letter, so words are split apart from each other.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Texts that the machine reads before it is sent to the tasks.
_FIRST_TEXTS = 1_000


class Transducer:
    """Counts the tokens of words, given the score of each piece (higher merges first)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.starts = {p[:i] for p in scores for i in range(1, len(p))}
        self.states: list[tuple] = [((("", 0, ""),))]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.apart: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging of the best pair."""
        parts, score, none = list(text), self.scores.get, -1e30
        while len(parts) > 1:
            merged = [score(a + b, none) for a, b in zip(parts, parts[1:])]
            best = max(merged)
            if best == none:
                break
            i = merged.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other are what their text is split into."""
        key = (left, right)
        if key not in self.apart:
            self.apart[key] = not left or self._merged(left + right) == [left, right]
        return self.apart[key]

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        if char not in self.scores:  # written as its bytes; nothing merges across it
            step = (0, len(char.encode("utf-8")))
        else:
            places = self.states[state]
            token, before = next((s + char, n) for s, n, last in places
                                 if s + char in self.scores and self._stay_apart(last, s + char))
            after = before + 1
            longer = tuple((s + char, n - after, last) for s, n, last in places if s + char in self.starts)
            new = (*longer, ("", 0, token))
            if new not in self.numbers:
                self.numbers[new] = len(self.states)
                self.states.append(new)
                self.steps.append({})
            step = (self.numbers[new], after)
        self.steps[state][char] = step
        return step

    def count(self, word: str) -> int:
        state = total = 0
        for char in word:
            step = self.steps[state].get(char) or self._step(state, char)
            state, total = step[0], total + step[1]
        return total


class TokenCounter:
    """Counts the tokens of texts; words that come again are looked up."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in p.lstrip(SPACE) for p in scores):
            raise ValueError("a vocabulary with pieces that go on after a space is not supported")
        self.transducer, self.known = Transducer(scores), {}

    def word(self, word: str) -> int:
        if word not in self.known:
            self.known[word] = self.transducer.count(word)
        return self.known[word]

    def summed(self, chunk: str) -> tuple[str, int | None, str]:
        """(text up to the first word boundary, tokens, text after the last one); the
        number is None where a chunk has no boundary."""
        words = _WORD.findall(chunk)
        return (chunk, None, "") if len(words) < 2 else (words[0], sum(map(self.word, words[1:-1])), words[-1])

    def joined(self, a: tuple, b: tuple) -> tuple[str, int | None, str]:
        """The sum of two neighbouring chunks."""
        (head, n, tail), (next_head, m, end) = a, b
        words = _WORD.findall((head if n is None else tail) + next_head)
        if n is None and m is None:
            return (words[0], None, "") if len(words) == 1 else (words[0], 0, words[1])
        if n is None:
            return words[0], m + sum(map(self.word, words[1:])), end
        if m is None:
            return head, n + sum(map(self.word, words[:-1])), words[-1]
        return head, n + m + sum(map(self.word, words)), end

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        head, n, tail = reduce(self.joined, (self.summed(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)))
        return self.word(head) + (n or 0) + (self.word(tail) if tail else 0)


def piece_scores(model_file: str) -> dict[str, float]:
    """The mergeable pieces of a SentencePiece BPE model and their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not any(is_kind(i) for is_kind in special)}


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``) per document.

    Counts are those of the SentencePiece model: its whole text, without begin or end
    tokens; strings that look like special tokens are text. Made for BPE models with
    byte fallback that leave texts as they are. A null text counts as empty, with 0
    tokens. The machine first reads a few texts on Spark's driver, which only saves
    tasks from making the same states.
    """
    counter = TokenCounter(piece_scores(model_file))
    for row in documents.select(F.substring("text", 1, 2_000).alias("text")).limit(_FIRST_TEXTS).collect():
        counter.count(row["text"])

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return (documents.select("doc_id", n_bytes.alias("n_bytes"), count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
