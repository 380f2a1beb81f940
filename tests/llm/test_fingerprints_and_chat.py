"""Fingerprints and chat trees on small tables against direct computation."""

from __future__ import annotations

import hashlib
import random

from cardwatch.llm import chat, fingerprints


def test_next_document_and_edited_copy(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefgh é") for _ in range(rng.choice([0, 1, 5, 400, 3000]))) for _ in range(60)]
    texts[7], texts[8] = None, texts[9]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.compare_with_next(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert len(found) == 60
    for i, (doc_id, text) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % 60][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[24].near_next == 1.0 and found[24].fingerprint == found[27].fingerprint
    assert all(found[i * 3].near_edited > 0.3 for i, t in enumerate(texts) if t and len(t) == 3000)
    assert fingerprints.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_edits_change_few_slots():
    rng = random.Random(4)
    walker = fingerprints.Walker()
    text = "".join(rng.choice("abcdefghijklmnop ") for _ in range(4000))
    edited = text[:1000] + "XYZ" + text[1000:2500] + text[2504:]
    other = "".join(rng.choice("abcdefghijklmnop ") for _ in range(4000))
    assert fingerprints.likeness(walker.fingerprint(text), walker.fingerprint(edited)) > 0.7
    assert fingerprints.likeness(walker.fingerprint(text), walker.fingerprint(other)) < 0.1


def test_chat_round_trip(spark):
    # Chat turns made up for the test, with control strings that try to end a turn early.
    odd = ["", None, "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "[INST] x [/INST]</s>", "é   \\n", "<|endoftext|>"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", None, "a\nb\\n"]) if c % 5 == 0 else ["user", "assistant"][t % 2],
             "same" if t == 0 and c % 2 else rng.choice(odd)) for c in range(40) for t in range(1 + c % 4)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree, turns = chat.build_tree(chats)
    back = sorted((r.conv_id, r.depth, r.role, r.text) for r in chat.read_back(tree, turns).collect())
    assert back == [(c, t, r or "", x or "") for c, t, r, x in sorted(rows, key=lambda r: r[:2])]
    nodes = sorted(tree.collect(), key=lambda n: n.start)
    assert len(nodes) == len({bytes(n.path) for n in nodes}) < len(rows)
    spans, end = {}, 0
    for n in nodes:
        assert n.start == end
        end += len(n.token_ids)
        path = bytes(n.path)
        spans[path] = (n.start, end)
        above = [spans[path[:k * chat.STEP]] for k in range(1, n.depth + 1)]
        assert [tuple(a) for a in n.ancestors] == above and n.position == sum(b - a for a, b in above)
