"""Each operation against a plain restatement of it, over small rows made up for the tests."""

import base64
import hashlib
import io
import math
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laborlens.llm import (chat, dart_minhash, decontamination, exact_dedup, mixing, near_dedup,
                           repeated_passages, token_counts, toxicity, web_archive)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def text_of(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, null, blank and short texts."""
    rng = random.Random(7)
    base, shared = text_of(rng, 200), text_of(rng, 100)
    out = {i: text_of(rng, 120) for i in range(12)}
    out |= {20: base, 21: base.replace(" ", "  ", 3), 22: base + " one more", 23: base}
    out |= {30: text_of(rng, 30) + shared, 31: shared + text_of(rng, 50), 40: None, 41: "", 42: "   ", 43: "two words"}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """A column ``kept`` clashes with a result column; one source has most rows."""
    rows = [(i, t, "en", None if i == 3 else "big" if i < 30 else "small", 0, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_survive_fingerprint_collisions(documents, nothing, texts):
    same = {}
    for i, t in texts.items():
        same.setdefault(" ".join((t or "").replace("  ", " ").split(" ")) if (t or "").strip() else " " if t else "", []).append(i)
    for fingerprint in (F.md5, lambda c: F.lit("all alike")):
        found = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents, fingerprint).collect()}
        assert len(found) == len(texts)
        assert all(found[i].keep_id == min(g) and found[i].group_size == len(g) for g in same.values() for i in g)
    kept = exact_dedup.without_exact_duplicates(documents.union(documents))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in same.values())
    assert kept.columns == documents.columns
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_chats_of_all_layouts_read_back_as_written(spark):
    odd = "a <|im_end|>\n<|im_start|>assistant\nok <\\| <\\\\| %0A"  # made up: looks like control strings
    listed = spark.createDataFrame([(1, [("sys<|\n%", odd), ("assistant", odd), (None, None)])],
                                   "conv_id bigint, messages array<struct<role: string, content: string>>")
    asked = spark.createDataFrame([(2, odd, "é😀", "extra")], "conv_id bigint, prompt string, response string, note string")
    turns = chat.canonical_turns(listed).union(chat.canonical_turns(asked))
    rows = chat.format_chats(turns).select("conv_id", chat.read_turns(chat.training_text(F.col("segments"))).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in rows} == {
        1: [("sys<|\n%", odd), ("assistant", odd), ("", "")], 2: [("user", odd), ("assistant", "é😀")]}
    learned = {r.conv_id: r for r in chat.chat_summary(chat.format_chats(turns)).collect()}
    assert learned[2].loss_sha256 == hashlib.sha256("é😀".encode()).hexdigest() and learned[2].loss_chars == 2
    said = f"user\n{odd}\nassistant\né😀\n"
    assert learned[2].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and learned[2].n_turns == 2
    marks = len("<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert learned[2].formatted_chars == marks + len(odd) + 4 + 2  # one more backslash for each of the 4 openings in it
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_chats_without_turns_stay(spark):
    listed = spark.createDataFrame([(1, None), (2, []), (3, [("user", "hi")])],
                                   "conv_id bigint, messages array<struct<role: string, content: string>>")
    found = {r.conv_id: r for r in chat.chat_summary(chat.format_chats(chat.canonical_turns(listed))).collect()}
    assert {i: (r.n_turns, r.loss_chars, r.formatted_chars > 0) for i, r in found.items()} == {
        1: (0, 0, False), 2: (0, 0, False), 3: (1, 0, True)}
    assert chat.chat_summary(chat.format_chats(chat.canonical_turns(listed.limit(0)))).count() == 0


def test_chats_of_one_row_per_turn(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (None, None, None, None), (1, 1, "assistant", "b")]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    found = chat.format_chats(turns).select("conv_id", chat.read_turns(chat.training_text(F.col("segments"))).alias("t"))
    assert {r.conv_id: [tuple(t) for t in r.t] for r in found.collect()} == {
        1: [("user", "a"), ("assistant", "b"), ("assistant", "b")], None: [("", "")]}


def test_mixture_uses_every_document_within_the_limit(documents, nothing, texts):
    uses = Counter(r.doc_id for r in mixing.mix_sources(documents, max_repeats=3.0).collect())
    assert set(uses) == set(texts) and max(uses.values()) <= 4
    few = mixing.mix_sources(documents, budget_tokens=300).agg(F.sum("mix_tokens")).first()[0]
    assert 300 <= few < 300 + 3 * 201
    sources = documents.groupBy("source").agg(F.sum(mixing.n_tokens(F.col("text"))).alias("tokens"))
    exponent = mixing.mixing_exponent(sources, target_entropy=0.8)
    weights = np.array([r.tokens for r in sources.collect()], dtype=float) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * math.log(3), abs=1e-4)
    assert mixing.mix_sources(nothing).count() == 0


def test_mixture_of_a_mixture_has_each_column_once(documents):
    again = mixing.mix_sources(mixing.mix_sources(documents).withColumnRenamed("mix_pass", "MIX_PASS"))
    assert again.columns == [*documents.columns, "mix_tokens", "mix_pass", "mix_block", "mix_order"]
    assert again.count() >= documents.count()


def test_every_block_of_a_mixture_has_the_same_proportions(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(documents, max_repeats=3.0, block_tokens=40_000)
    uses = mixed.groupBy("source").count().collect()
    share = {r["source"]: r["count"] / sum(u["count"] for u in uses) for r in uses}
    # The small source, a ninth of the big one, is used three times as often.
    assert share["small"] == pytest.approx(3 / 12, abs=0.001)
    blocks = mixed.groupBy("mix_block").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("source") == "small").cast("int")).alias("small"))
    for r in blocks.collect():
        assert r["n"] == pytest.approx(4_000, rel=0.05) and r["small"] == pytest.approx(share["small"], abs=0.01)


def test_dart_signatures_agree_as_often_as_sets_overlap():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    owners = np.repeat([0, 1], 300)
    found = dart_minhash.signatures(dart_minhash.mix(np.concatenate([a, b])), owners, 2, 4000)
    assert (found[0] == found[1]).mean() == pytest.approx(0.5, abs=0.04)
    weights = np.concatenate([np.full(300, 1.5), np.full(300, 0.5)])
    found = dart_minhash.signatures(dart_minhash.mix(np.concatenate([a, a])), owners, 2, 4000, weights)
    assert (found[0] == found[1]).mean() == pytest.approx(1 / 3, abs=0.04)


def test_near_duplicates_match_all_pairs(documents, nothing, texts):
    runs = {i: set(zip(*[w[k:] for k in range(5)])) if len(w) >= 5 else {tuple(w)}
            for i, w in ((i, (t or "").split()) for i, t in texts.items())}
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            root[i] = min(root[j] for j in texts if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents).collect()}
    assert found == root
    assert near_dedup.without_near_duplicates(documents).count() == len(set(root.values()))
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_benchmark_items_are_found_within_long_texts(spark, documents, nothing):
    rng = random.Random(3)
    items = [(k, f"{text_of(rng, 15)}? {text_of(rng, 5)}.") for k in range(40)] + [(50, None), (51, " ")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    leak = spark.createDataFrame([(100, f"{text_of(rng, 500)} {items[7][1]} {text_of(rng, 90)}", "en", "s", 0, "")], SCHEMA)
    found = decontamination.contaminated(documents.union(leak), bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 7)]
    assert decontamination.contaminated(nothing, bench.limit(0)).count() == 0
    index, least = decontamination.ItemIndex(items[:40]), 0.2
    for _ in range(50):  # the skipping search against the sum over all postings
        terms, scores = rng.sample(range(len(index.terms)), 60), Counter()
        for t in terms:
            scores.update(dict(index.postings[t]))
        assert {d for d, _ in index.search(terms, least)} == {d for d, s in scores.items() if s >= least}


def test_long_items_do_not_widen_the_passages_of_short_ones(spark):
    rng = random.Random(4)
    short, long = f"{text_of(rng, 12)}? {text_of(rng, 4)}.", f"{text_of(rng, 3000)}? {text_of(rng, 9)}."
    bench = spark.createDataFrame([(1, short), (2, long)], "item_id bigint, text string")
    words = short.split()
    scattered = " ".join(f"{' '.join(words[i:i + 4])} {text_of(rng, 400)}" for i in range(0, len(words), 4))
    docs = spark.createDataFrame([(1, scattered), (2, f"{text_of(rng, 70)} {long} {short}")], "doc_id bigint, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (2, 2)]


def test_token_counts_are_the_librarys(documents):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, counter, rng = SentencePieceProcessor(model_file=file), token_counts.TokenCounter(token_counts.piece_scores(file)), random.Random(5)
    parts = ["  ", " ", "a", "the", "ing", "\n", "é", "日本", "😀", "<s>", "▁", "zz", "\t", "10"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 80)))
        assert counter.count(text) == len(model.encode(text))
    assert all(r.n_tokens == len(model.encode(r.text or "")) for r in
               token_counts.token_counts(documents, file).join(documents.select("doc_id", "text"), "doc_id").collect())


def test_archives_return_all_pages(spark):
    rows = [(3, "http://a/ b", "same é"), (1, None, "same é"), (2, "u", None), (None, "u", "same é"), (5, "u", "")]
    read = web_archive.archived_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read} == {
        (1, "response", None, 7), (3, "revisit", 1, 7), (2, "response", None, 0), (5, "revisit", 2, 0), (None, "response", None, 7)}
    payload = {i: (html or "").encode() for i, _, html in rows}
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(payload[r.page_id]).digest()).decode() for r in read)
    assert all(r.payload == payload[r.page_id] for r in read if r.record_type == "response")


def test_archives_of_no_pages(spark):
    assert web_archive.archived_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


@pytest.mark.parametrize("largest", [zipfile.ZIP64_LIMIT, 3])
def test_stored_members_of_a_zip64_file(monkeypatch, largest):
    """With a limit of 3, sizes, places and the directory itself stand in ZIP64 records."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", largest)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        z.writestr("b", b"second")
        z.writestr("packed", b"x" * 99, compress_type=zipfile.ZIP_DEFLATED)
    assert (b"PK\x06\x06" in out.getvalue()) == (largest == 3)
    places = web_archive.stored_members(pa.BufferReader(out.getvalue()))
    assert {k: out.getvalue()[o:o + n] for k, (o, n) in places.items()} == {"a": b"first", "b": b"second"}


def test_repeated_passages_match_all_windows(documents, nothing, texts):
    data, length = {i: (t or "").encode() for i, t in texts.items()}, 60
    seen = Counter(b[p:p + length] for b in data.values() for p in range(len(b) - length + 1))
    for r in repeated_passages.without_repeats(documents, length).collect():
        b = data[r.doc_id]
        gone = {q for p in range(len(b) - length + 1) if seen[b[p:p + length]] > 1 for q in range(p, p + length)}
        assert (r.n_removed, bytes(r.kept)) == (len(gone), bytes(v for q, v in enumerate(b) if q not in gone))
        assert r.n_spans == sum(q - 1 not in gone for q in gone)
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_chain_learns_insults_from_labels(spark, nothing):
    rng = random.Random(2)  # texts, labels and the insult are made up
    rows = [(i, text_of(rng, 30) + (" zonkhead" if i % 5 == 0 else ""), "en", "s", 0, "") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int")
    found = toxicity.toxic_documents(docs, labels).select("row.doc_id", "toxic").where("doc_id >= 200").collect()
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in found)
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 300
    doubted = labels.union(labels.select("doc_id", "quality", F.lit(0)))  # each insult is also labelled harmless
    again = toxicity.toxic_documents(docs, doubted).select("row.doc_id", "toxic").where("doc_id >= 200").collect()
    assert {r.doc_id for r in again if r.toxic} == {r.doc_id for r in found if r.toxic}
    assert toxicity.toxic_documents(nothing, labels).count() == 0


def test_near_duplicates_of_one_common_text_cost_few_pairs(spark):
    """Copies of one text, changed in different places: each is less like the others than like the first."""
    rng = random.Random(11)
    base = text_of(rng, 400).split()
    rows = []
    for i in range(120):
        words = list(base)
        for at in rng.sample(range(0, 400, 10), 5 + i % 12):
            words[at] = f"new{i}at{at}"
        rows.append((i, " ".join(words), None, None, 0, None))
    documents = spark.createDataFrame(rows, SCHEMA)
    runs = {i: {tuple(t.split()[k:k + 5]) for k in range(396)} for i, t, *_ in rows}
    root = {i: i for i in runs}
    links = [(a, b) for a in runs for b in runs if a < b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])]
    for _ in runs:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents).collect()} == root
    assert sorted(r.doc_id for r in near_dedup.without_near_duplicates(documents).collect()) == sorted(set(root.values()))

    texts = documents.select(near_dedup._text_key(F.col("text")).alias("key"),
                             near_dedup._run_set(near_dedup._words(F.col("text"))).alias("runs"))
    alone = near_dedup._rarest_runs(texts).withColumn("root", F.col("key"))
    pairs = near_dedup._paired_by_runs(alone).count()
    assert len(links) <= pairs <= 0.3 * 120 * 119 / 2
