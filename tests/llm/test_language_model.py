"""Language-model scores against counts made in plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from cardwatch.llm import language_model
from cardwatch.llm.language_model import EliasFano


def test_elias_fano_finds_values_and_successors():
    rng = np.random.default_rng(1)
    for size, universe in ((1, 1), (5, 1000), (3000, 5000), (3000, 1 << 45)):
        values = np.sort(rng.integers(0, universe, size)).astype(np.uint64)
        coded = EliasFano(values, universe)
        assert (coded.get(np.arange(size)) == values).all()
        asked = np.concatenate((values, rng.integers(0, universe, 500).astype(np.uint64)))
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["the", "THE", "of", *(f"w{rng.randrange(300)}" for _ in range(4))])
                         for _ in range(rng.choice([1, 30, 200])))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, " \n x\x0by")]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""] for i, t in rows}
    train = {i for i in words if zlib.crc32(str(i).encode()) % 7 != 2}
    single = Counter(w for i in train for w in words[i])
    pairs = Counter(p for i in train for p in zip(["", *words[i]], words[i]))
    n, v, m = sum(single.values()), len(single), language_model.WEIGHT
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id not in train, len(own), n)
        assert r.n_known == sum(single[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((single[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        exact = sum(math.log10((pairs[p] + m * (single[p[1]] + 1) / (n + v + 1)) / (single[p[0]] + m))
                    for p in zip(["", *own], own))
        assert abs(r.score - exact) <= len(own) * language_model.STEP


def test_a_frequent_pair_is_spread_over_all_shards():
    word, before = np.full(8000, 12345, np.uint64), np.full(8000, 678, np.uint64)
    hot = language_model.mix(word[:1] + before[:1])
    shard = language_model._deal_out(word, before, np.arange(8000, dtype=np.uint64), word[:1], hot, 8)
    assert np.bincount(shard, minlength=8).max() < 1200


def test_rows_of_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a"), (None, "b"), (2, "a b")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert {i: r.n_tokens for i, r in found.items()} == {1: 5, None: 2, 2: 3}
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_scores_of_a_repeated_word(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    docs = spark.createDataFrame([(i, "again " * 500) for i in range(40)], "doc_id long, text string")
    train = sum(zlib.crc32(str(i).encode()) % 7 != 2 for i in range(40))
    m, total = language_model.WEIGHT, train * 501 + 3
    part = lambda pair, word, before: math.log10((pair * train + m * (word * train + 1) / total) / (before * train + m))
    exact = part(1, 500, 1) + 499 * part(499, 500, 500) + part(1, 1, 500)
    for r in language_model.score_documents(docs).collect():
        assert (r.n_tokens, r.n_known) == (501, 501) and abs(r.score - exact) < 0.01
