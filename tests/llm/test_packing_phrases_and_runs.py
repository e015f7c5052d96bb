"""Packing, collocations and periodic runs against plain restatements, over small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from laborlens.llm import collocations, packing, periodic_runs

SCHEMA = "doc_id bigint, text string, lang string, length string, runs string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, rows, parts=3):
    """Columns ``length`` and ``runs`` clash with result columns."""
    return spark.createDataFrame([(i, t, lang, "x", "x") for i, t, lang in rows], SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    words = ["The", "cat", "don't", "élan", "STRASSE", "naïve", "x1y22", "<|endoftext|>", "…!?", "日本", "éa"]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    return [None, "", " \n ", "one", "a\tb\x0bc d e", " lead", "trail \r\n", "x<|startoftext|>y", "́x ́y",
            long, *[" ".join(rng.choice(words) for _ in range(rng.randint(1, 900))) for _ in range(40)]]


def test_packing_puts_each_token_into_one_sequence(spark, odd_texts):
    from tokenizers import Tokenizer

    rows = [(i, t, None) for i, t in enumerate(odd_texts)] + [(None, "no id", None)]
    pieces = packing.pack_documents(table(spark, rows), TOKENIZER).collect()
    library = Tokenizer.from_file(TOKENIZER)
    own = defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
    assert len(own) == len(rows)
    for i, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(own[i], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in found), dtype="<u4").tolist() == want
        assert [p.start for p in found] == np.cumsum([0, *[p.length for p in found]])[:-1].tolist()
        assert all(p.doc_tokens == len(want) and p.offset == 0 and len(p.ids) == 4 * p.length for p in found)
        short = [p.length for p in found if p.length < packing.LONGEST]
        assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)
    order = sorted(pieces, key=lambda p: p.sequence_id)
    assert [p.sequence_id for p in order] == list(range(len(pieces)))
    assert [p.length for p in order] == sorted((p.length for p in pieces), reverse=True)


def test_words_before_stops_and_with_capitals_are_tokenised_once():
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    texts = ["Some words. SOME words, some WORDS", "words... H\u0331.a \u0130. <|startoftext|>.", "T\u0308 t\u0308 a.b!?c"]
    ids, _ = words.ids(pa.array(texts), 1)
    library = Tokenizer.from_file(TOKENIZER)
    assert ids.tolist() == [i for t in texts for i in [*library.encode(t, add_special_tokens=False).ids, 1]]
    kept = words.units.to_pylist()
    assert kept.count("some") == kept.count("words") == 1 and not {"Some", "SOME", "words.", "words,"} & set(kept)


def test_packing_of_nothing_and_wrong_lengths(spark):
    assert packing.pack_documents(table(spark, []), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(table(spark, []), TOKENIZER, longest=1000)


def test_tokenizers_that_keep_white_space_read_whole_texts(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  words\n and more"
    found = packing.pack_documents(table(spark, [(1, text, None)]), file, end_id=7).orderBy("start").collect()
    want = Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids + [7]
    assert np.frombuffer(b"".join(p.ids for p in found), dtype="<u4").tolist() == want


def plain_collocations(rows, support, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        gone = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(5)
    common = ["New York", "new york city", "état-major", "a", "b", "c", "d", "in spite of", "Ünder", "x" * 50]
    rows = []
    for i in range(300):
        parts = [rng.choice(common) + rng.choice([" ", "  ", "\t", ", ", ".", "\n", "\r"]) for _ in range(rng.randint(0, 60))]
        rows.append((i, "".join(parts), rng.choice(["en", "en", "en", None, "und", "fr"])))
    rows += [(None, None, None), (7, "", "en"), (7, rows[7][1], "en"), (400, "only here", "xx"), (401, " . ", "yy")]
    for support, top in ((30, 2000), (9, 12), (1, 50)):
        found = collocations.collocations(table(spark, rows), support, top).collect()
        assert sorted(tuple(r) for r in found) == plain_collocations(rows, support, top)
    assert collocations.collocations(table(spark, [])).count() == 0


def plain_runs(words):
    """Every run by trying each period."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                length = i - start + q
                if length >= max(6, 4 * q) and not any(s <= start and start + length <= s + n for s, n, p in out if q % p == 0):
                    out.append((start, length, q))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(9)
    rows = [(0, None, None), (1, "", None), (2, " \n ", None), (3, "a a a a a", None), (4, "a a a a a a a", None), (None, "b " * 6, None)]
    for i in range(5, 400):
        words = [rng.choice("abcdé" if i % 2 else "ab") for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            root = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
            at = rng.randint(0, len(words))
            words[at:at] = (root * 8)[:rng.randint(3 * len(root), 8 * len(root))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words), None))
    rows.append((400, " ".join(str(i % 700) for i in range(9_000)), None))
    searched = periodic_runs.periodic_runs(table(spark, rows))
    found = {r.doc_id: r for r in searched.collect()}
    summary = {r.doc_id: r for r in periodic_runs.run_summary(searched).collect()}
    assert len(found) == len(summary) == len(rows)
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        want = plain_runs(words) if i != 400 else [(0, 9_000, 700)]
        assert [tuple(r) for r in found[i].runs] == want
        inside = {k for s, n, q in want for k in range(s + q, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in inside)
        assert found[i].collapsed == kept
        got = summary[i]
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (got.start, got.length, got.period, got.exponent_milli) == (
            (*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert got.n_runs == len(want)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs.periodic_runs(table(spark, [])).count() == 0


def test_mined_phrases_have_short_numbers():
    """What is shuffled for each phrase has two bytes of zeros; shards stay apart. The text is made up."""
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 8, "text": ["one two three"] * 8, "shard": pa.array(range(8), pa.int32())})
    found = next(collocations._mining(1, None)(iter([batch]))).column("phrase").to_numpy()
    assert len(np.unique(found)) == 24 and not (found & 0xFFFF).any()
