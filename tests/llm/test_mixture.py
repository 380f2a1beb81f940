"""Source mixing against a direct computation of targets and cuts."""

from __future__ import annotations

import random
import re

import pytest

from cardwatch.llm.mixture import mix_sources

SCHEMA = "doc_id long, source string, text string, size string, target int"


def wanted(sizes: dict, weights: list, share: float, most: float) -> dict:
    """Targets by dealing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        found = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        above = {s for s in order if s not in full and found[s] > most * sizes[s]}
        if not above:
            return found
        full |= above


def test_sources_meet_their_targets(spark):
    rng = random.Random(8)
    sources = ["web"] * 30 + ["é", "a", "B", None, "", "tiny", "漢", "none"]
    rows = [(i, (s := rng.choice(sources)), None if s == "none" or i % 50 == 0 else " \t\x0b".join(
        rng.choice(["a", "é\xa0x", "\x1c"]) for _ in range(rng.choice([0, 1, 30, 400]) if s != "tiny" else 1)), "x", 1)
        for i in range(900)]
    rows += [(5000, "web", "one two three", "x", 1)] * 40 + [(None, "web", "four", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs.repartition(7)).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id or -1, r.source or "", r.size) for r in found) == sorted(
        (i or -1, s or "", size(text)) for i, s, text, *_ in rows)
    sizes: dict = {}
    for _, source, text, *_ in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    targets = wanted(sizes, [3, 1, 2], 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) < 1.001 for s in sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    again = mix_sources(docs.repartition(3)).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(found, key=key) == sorted(again, key=key)


def test_few_words_and_none(spark):
    docs = spark.createDataFrame([(1, "a", None, "", 0), (2, None, " ", "", 0)], SCHEMA)
    assert {(r.doc_id, r.target, r.taken) for r in mix_sources(docs).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
    assert mix_sources(docs.limit(0)).count() == 0
    one = spark.createDataFrame([(1, "a", "x y", "", 0)], SCHEMA)
    assert [(r.target, r.taken) for r in mix_sources(one, share=5.0).collect()] == [(4.0, 4)]
