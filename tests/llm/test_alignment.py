"""Tokenizer alignment against a token-by-token computation, and its minimal perfect hash."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cardwatch.llm.alignment import align_tokenizers, byte_tokens
from cardwatch.llm.minimal_hash import MinimalHash


def test_every_key_has_its_own_number():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 70, 20_000):
        keys = np.unique(rng.integers(0, 1 << 40, n))
        index = MinimalHash(np.repeat(keys, 2))
        assert sorted(index.find(keys)) == list(range(len(keys))) and list(index.keys[index.find(keys)]) == list(keys)
        others = np.setdiff1d(rng.integers(0, 1 << 40, 500), keys)
        assert (index.find(others) == -1).all()


def spelled(text: str) -> tuple[list, list]:
    """(id, bytes) of each token of both vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    by_id = {i: token for token, i in byte_tokens(f"{folder}/byte_bpe_50k.json").items()}
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    return ([(i, by_id[i]) for i in a.encode(" " + text, add_special_tokens=False).ids],
            [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)])


def test_alignment_equals_token_by_token_computation(spark):
    # Texts made up for the test, with strings that look like special tokens.
    texts = ["The quick brown fox doesn't jump.", "<|endoftext|></s> [INST]", "Ünïcödé 漢字 🙂", "", None, "a  b\t\nc ", " lead", "▁x",
             "The quick brown fox doesn't jump.", "1234567", "\x00\x7f", "the " * 3000, "É" * 500, "é", "x"]
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(None, "The fox", "other"), (0, texts[0], "other")]
    expected, counts = [], Counter()
    for doc_id, text, _ in rows:
        a, b = spelled(text) if text else ([], [])
        if any(b"".join(token for _, token in side) != b" " + (text or "").encode() for side in (a, b)):
            a, b = [], []
        links, groups = [], []
        while a:
            left, right = [a.pop(0)], [b.pop(0)]
            size = lambda side: sum(len(token) for _, token in side)
            while size(left) != size(right):
                side, rest = (left, a) if size(left) < size(right) else (right, b)
                side.append(rest.pop(0))
            links.append((left[-1][0], right[-1][0]))
            groups.append(tuple([i for i, _ in side] for side in (left, right)))
        counts.update(links)
        expected.append((doc_id, links, groups))
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [(doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                 sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
                 ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)) for doc_id, links, groups in expected]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    found = [tuple(row) for row in align_tokenizers(docs.repartition(40)).collect()]
    order = lambda row: (row[0] is None, row[0], row[1:])
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert sum(row[1] == 0 for row in found) >= 3
    assert align_tokenizers(docs.limit(0)).count() == 0
