"""Shared lines, benchmark search, quality and packing on small tables."""

from __future__ import annotations

import os
import random
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.boilerplate import remove_shared_lines
from cardwatch.llm.decontamination import find_benchmark, remove_contaminated
from cardwatch.llm.packing import pack
from cardwatch.llm.quality import _with_votes, score_quality


def test_shared_lines_stay_in_their_first_document(spark):
    rows = [(i, f"own {i}\n shared line \nend {i}", f"site{i % 10}", 0) for i in range(30)]
    rows += [(30, "own\nfew sites", "site1", 0), (31, "few sites", "site2", 0), (32, None, "site3", 0), (None, "shared line", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line int")
    found = {r.doc_id: r for r in remove_shared_lines(docs, min_sites=8).collect()}
    assert found[0].text == rows[0][1] and found[5].text == "own 5\nend 5" and found[5].removed_lines == 1
    assert [found[i].text for i in (30, 31, 32, None)] == ["own\nfew sites", "few sites", None, "shared line"]
    assert remove_shared_lines(docs.limit(0)).count() == 0


def test_rows_without_a_site_are_no_site(spark):
    rows = [(i, "shared line", f"site{i}" if i < 7 else None, 5, "x") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int, removed_positions string")
    found = remove_shared_lines(docs, min_sites=8)
    assert found.columns == ["doc_id", "text", "source", "removed_positions", "removed_lines"]
    assert {(r.text, r.removed_lines) for r in found.collect()} == {("shared line", 0)}
    assert sum(r.text == "" for r in remove_shared_lines(docs, min_sites=7).collect()) == 8


def test_benchmark_passages_with_edits(spark):
    item = "Which of the seven rivers named in the old song runs north before it reaches the sea?"
    docs = [(1, f"Before. {item} After."), (2, item.upper().replace(" ", " \n")), (3, "x " + item.replace("seven", "eleven")),
            (4, "Rivers run north and reach the sea."), (5, None), (6, ""), (None, "clean")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits) for r in find_benchmark(docs, benchmark).collect())
    assert found == [(1, 7, 0), (2, 7, 0), (3, 7, 2)]
    assert {r.doc_id for r in remove_contaminated(docs, benchmark).collect()} == {4, 5, 6, None}
    assert find_benchmark(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = [(1, "Quiz: who  wrote\nHamlet? Nobody knows."), (2, "Who wrote Hamlets?"), (3, "Guess who wrote Hamlet?"), (4, "請問中國的首都是哪裡？謝謝"),
            (5, "A smart artist's cart"), (6, "This is art."), (7, "Who wrote Hamlet"), (8, "art"), (9, "art\u0301")]
    items = [(1, "Who wrote Hamlet?"), (2, "中國的首都是哪裡"), (3, "art"), (4, " "), (5, None)]
    found = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.end) for r in found) == [
        (1, 1, 0, 23), (3, 1, 0, 23), (4, 2, 0, 10), (6, 3, 0, 11), (8, 3, 0, 3)]


def test_quality_tells_symbols_from_prose(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ri", "ver", "to", "wn", "qui", "et"]) for _ in range(rng.randint(1, 4)))
    prose = lambda: " ".join(word() + ("." if i % 9 == 8 else "") for i in range(90))
    junk = lambda: " ".join(rng.choice(["the%%%", "river***", "###", "$$$ a&&&"]) for _ in range(60))
    rows = [(i, junk() if i % 4 == 0 else prose()) for i in range(200)] + [(200, None), (201, " ")]
    found = {r.doc_id: r.keep for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i < 200 and i % 4 > 0 for i in range(202)}


def test_repetition_shows_in_texts_of_any_length(spark):
    rng = random.Random(5)
    fresh = " ".join(f"w{rng.randrange(5000)}" for _ in range(9001))
    again = "The same made-up sentence comes again. "
    rows = [(1, again * 20), (2, again * 3000), (3, fresh), (4, " ".join(fresh.split()[:1500])), (5, fresh + " " + again * 3000), (6, "")]
    found = _with_votes(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text")).collect()
    assert {r.doc_id: r._vote_repetition for r in found} == {1: -1, 2: -1, 3: 1, 4: 1, 5: -1, 6: 0}


def test_repeated_prose_is_not_kept(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ri", "ver", "to", "wn", "qui", "et"]) for _ in range(rng.randint(2, 5)))
    prose = lambda: " ".join(word() + ("." if i % 9 == 8 else "") for i in range(90))
    rows = [(i, prose()) for i in range(200)] + [(200 + i, f"The same made-up sentence number {i} comes again. " * 1000 * (i + 1)) for i in range(4)]
    found = {r.doc_id: r.keep for r in score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i < 200 for i in range(204)}


def test_packing_holds_each_token_once(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["The", "Été,", "don't", "a1b2", "(x).", "İ."]) for _ in range(rng.choice([0, 3, 900]))))
            for i in range(80)] + [(80, None)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    docs, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(docs.setdefault(p.doc_id, [])) and p.length == len(p.token_ids)
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p.token_ids))
        docs[p.doc_id] += p.token_ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert docs == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
