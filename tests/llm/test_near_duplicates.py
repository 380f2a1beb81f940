"""Near-duplicate groups against a brute-force comparison of all pairs of shingle sets."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa

from cardwatch.llm.near_duplicates import joining_links, named_by, near_duplicates, registers
from cardwatch.llm.words import WordHasher, shingles
from tests.conftest import data_dir


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    index, root = {}, {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        common = {}
        for s in sets[i]:
            for j in index.setdefault(s, []):
                common[j] = common.get(j, 0) + 1
            index[s].append(i)
        for j, n in common.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def test_equals_brute_force_on_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_equals_brute_force_on_edited_families(spark):
    # Texts made up for the test: families of random words with edits of every size, so many pairs lie near the limit.
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 7, 40, 150, 900]))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 12))):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(words).upper() if rng.random() < .2 else " ".join(words)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " \n", "one", "One", "é É", "É É"])]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], "doc_id long, text string, component string, rep string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_a_family_passes_on_no_more_links_than_join_it():
    # Made-up texts of 200 words, each with four of a common text's words changed: most pairs look alike, few are linked.
    rng, counts = random.Random(2), []
    base = [f"w{i}" for i in range(200)]
    for n in (100, 400):
        words = [[f"x{rng.randrange(10 ** 6)}" if i in changed else w for i, w in enumerate(base)]
                 for changed in (rng.sample(range(200), 4) for _ in range(n))]
        column = pa.array([" ".join(w) for w in words])
        (_, hashes, ends), = WordHasher().blocks(column)
        sets = [shingles(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        ids = np.arange(n)
        links = joining_links(ids, ids, ids, ids, np.stack([registers(s) for s in sets]), sets, 75)
        groups = {(i, c) for i, _, c, _ in brute_force([(i, " ".join(w)) for i, w in enumerate(words)])}
        counts.append(n - len({c for _, c in groups}))
        assert len(links) == counts[-1] > 0


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True)]


def test_texts_are_not_shuffled_to_find_a_few_of_them(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "repeat('a ', 100) AS text")
    ids = spark.createDataFrame([(3,), (3,), (7,), (99,), (None,)], "doc_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the planner took the ids for a large table
    try:
        found = named_by(docs, ids)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in found.collect()) == [3, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
