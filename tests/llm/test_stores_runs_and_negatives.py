"""The token store, periodic runs and hard negatives against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm import hard_negatives, periodic_runs, token_store

# made-up texts for the tests: repeats, blanks, marks, a special token as text, a null, a repeated and a missing id
TEXTS = [(3, "It's a test, isn't it? YES."), (1, None), (2, ""), (5, " \n\t"), (4, "x<|endoftext|>y é.eé a b"),
         (7, "word, word. " * 3000), (7, "again under the same id"), (7, "again under the same id"), (None, "no id")]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.VOCABULARY))


def test_a_store_returns_every_document_by_its_key(spark, tokenizer, tmp_path):
    path = str(tmp_path / "store")
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, shard string")
    token_store.write_store(docs, path, tokenizer, shard_ids=50, bucket_keys=2)
    got = token_store.read_ids(token_store.stored_keys(spark, path), path).collect()
    assert len(got) == len(TEXTS)
    ids = {t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for _, t in TEXTS}
    want = sorted((i is not None, i or 0, bytes(ids[t])) for i, t in TEXTS)
    assert sorted((r.key is not None, r.key or 0, bytes(r.value)) for r in got) == want
    # documents lie one after another, in the order of their ids
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at and len(r.value) == 4 * r.n_tokens
        at += r.n_tokens
    assert [r.key for r in sorted(got, key=lambda r: r.start)] == sorted((i for i, _ in TEXTS), key=lambda i: (i or 0))


def test_words_of_letters_go_straight_to_the_model(tokenizer, monkeypatch):
    encoder, sent = token_store.PieceEncoder(tokenizer, 1), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    texts = ["Plain words, Plain WORDS", "", "extraordinarily plain", "it's é 12 mixed", "word x<|endoftext|>y"]
    ids, sizes = encoder.encode(pa.array(texts))
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))
    assert sent and not any(word in "".join(sent).lower() for word in ("plain", "words", "mixed"))


def test_a_store_tells_keys_that_it_lacks(spark, tokenizer, tmp_path):
    path = str(tmp_path / "store")
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    token_store.write_store(docs, path, tokenizer)
    keys = spark.range(30, 5000).select(F.col("id").alias("key"), F.lit(0).cast("long").alias("copy"))
    assert sorted(r.key for r in token_store.read_ids(keys, path).collect()) == list(range(30, 40))


def test_an_empty_store_can_be_read(spark, tokenizer, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_store(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer)
    assert token_store.read_ids(token_store.stored_keys(spark, path), path).count() == 0


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5000)
    perfect = token_store.PerfectHash.of(keys)
    assert sorted(perfect.slots(keys)) == list(range(5000))


def plain_runs(words):
    """Every run of a sequence, by trying all periods at all places."""
    out, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q) and (start, i + q) not in seen:
                seen.add((start, i + q))
                out.append((start, i + q - start, q))
            i += i == start
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_all_places():
    draw = random.Random(3)
    for _ in range(60):
        texts = []
        for _ in range(draw.randint(1, 8)):
            kinds, size, text = draw.choice([1, 2, 3, 50]), draw.randint(0, 250), []
            while len(text) < size:
                text += [draw.randrange(kinds) for _ in range(draw.randint(1, 12))] * draw.randint(1, 9)
            texts.append(np.array(text, np.int64))
        got = list(zip(*[x.tolist() for x in periodic_runs.find_runs(texts)]))
        assert got == [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text.tolist())]


def test_collapsed_texts_keep_one_period(spark):
    long = "one two three " * 400_000  # longer than a block of text
    rows = [(1, "x " + "a b " * 5 + "y"), (2, None), (2, ""), (3, "no run here"), (4, long), (4, long)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = sorted((r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect())
    whole = (4, "one two three", [(0, 1_200_000, 3)])
    assert got == [(1, "x a b y", [(1, 10, 2)]), (2, "", []), (2, "", []), (3, "no run here", []), whole, whole]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs.where("doc_id in (1, 3)")).collect()}
    assert (digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 10, 2, 5000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"1,10,2\n").hexdigest()
    assert digests[3].n_runs == 0 and digests[3].start is None
    assert digests[3].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    out = set()
    for a in anchors:
        score = {i: int(np.dot(rows[a][1], v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            fit = [i for i in order if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fit[:3], 1)}
    return out


def test_negatives_match_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 50)
    draw = np.random.default_rng(4)
    whole = {i: (int(draw.integers(0, 4)), draw.integers(-3, 8, 5)) for i in range(200)}  # small numbers make many ties
    rows = [(i, label, [float(x) for x in v / 256], "x") for i, (label, v) in whole.items()]
    rows += [(300, None, [1.0] * 5, "x"), (301, 1, None, "x"), (302, 1, [1.0, None, 1.0, 1.0, 1.0], "x"),
             (303, 1, [float("nan")] * 5, "x"), (304, 1, [float("inf")] * 5, "x"), rows[0], rows[10]]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score string")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(whole, range(0, 200, 10)) and len(got) == len({tuple(r) for r in got})
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
