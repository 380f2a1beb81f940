"""Alignment of two tokenizers: which tokens of one end where tokens of the other end.

All documents are encoded with a byte-level vocabulary (A) and a piece vocabulary (B). Where
tokens of both end at the same byte, the two are linked. How often each pair of ids is linked in
the whole corpus tells which tokens stand for each other.

When two tokens end together, one is a suffix of the other. The two vocabularies therefore bound
the number of distinct pairs, however large the corpus is (under a million for vocabularies of
50,000 and 32,000), which is why their hash and counts can be sent to every task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored
from cardwatch.llm.minimal_hash import MinimalHash

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are aligned at once, and count vectors that one task adds up.
ROWS, FAN = 500, 32


def byte_tokens(vocabulary_file: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary's tokens by their bytes, without special tokens.

    Such files write each byte as a letter: the visible ones of Latin-1 as themselves, the
    others as the letters from U+0100 on.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = json.load(file)
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(b): b for b in visible}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): i
            for token, i in content["model"]["vocab"].items() if token not in special}


class TokenizerPair:
    """Encodes texts with both vocabularies; one instance serves a task.

    The byte-level vocabulary must number its tokens in the order of their merges.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece
        import tiktoken

        ranks = byte_tokens(byte_file)
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._texts = [self._piece_bytes(i) for i in range(self._pieces.get_piece_size())]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text with a space before it; none if its pieces don't spell it.

        Merges of bytes always spell their text.
        """
        none = np.zeros(0, np.uint32)
        for text, pieces in zip(texts, self._pieces.encode([text or "" for text in texts], num_threads=1)):
            if text and b"".join(map(self._texts.__getitem__, pieces)) == b" " + text.encode():
                yield self._bytes.encode_to_numpy(" " + text), np.array(pieces, np.uint32)
            else:
                yield none, none


class Aligner:
    """Finds the links between ids of both vocabularies; small enough to be sent to every task."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        tokens, pair = byte_tokens(byte_file), TokenizerPair(byte_file, piece_file)
        self.sizes = max(tokens.values()) + 1, len(pair._texts)
        self._lengths = np.zeros(self.sizes[0], np.int64), np.array([len(text) for text in pair._texts])
        self._lengths[0][list(tokens.values())] = [len(token) for token in tokens]

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and in ``b`` of the tokens that end together.

        Both may hold the ids of several texts in a row.
        """
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b)))
        if not len(a):
            return ends_a, ends_b
        place = np.searchsorted(ends_b, ends_a)
        here = np.flatnonzero(ends_b[place] == ends_a)
        return here, place[here]

    def pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The linked pairs of ids, each as one number."""
        here, there = self.links(a, b)
        return a[here].astype(np.int64) * self.sizes[1] + b[there]


def encoded(docs: DataFrame, byte_file: str, piece_file: str, aligner: Aligner) -> DataFrame:
    """Ids of each text by both vocabularies, and the pairs that its task meets there first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, met = TokenizerPair(byte_file, piece_file), np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                a, b = zip(*tokenizers.encode(rows.column(1).to_pylist()))
                new = np.setdiff1d(aligner.pairs(np.concatenate(a), np.concatenate(b)), met)
                met = np.union1d(met, new)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array([ids.astype(kind).tobytes() for ids in column], pa.binary())
                                       for column, kind in zip((a, b), id_types(aligner))),
                     pa.array([new, *[[]] * (len(rows) - 1)], pa.list_(pa.int64()))], ["doc_id", "a", "b", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, a binary, b binary, pairs array<long>")


def id_types(aligner: Aligner) -> list[str]:
    return ["<u2" if size <= 1 << 16 else "<u4" for size in aligner.sizes]


def read_ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows of a stored column one after another, and where each row's begin and end."""
    cells = column.to_pylist()
    offsets = np.cumsum([0, *map(len, cells)]) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(cells), kind), offsets


def count_links(tokens: DataFrame, aligner: Aligner, index: MinimalHash) -> np.ndarray:
    """How many links of the corpus hold each pair, in the order of ``index``.

    Each task counts into a vector as long as the index. The vectors are added up in a tree, so
    that no task, nor the driver, meets more than a few at once.
    """
    kinds, size = id_types(aligner), len(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                (a, _), (b, _) = (read_ids(batch.column(i).slice(first, ROWS), kinds[i]) for i in (0, 1))
                total += np.bincount(index.find(aligner.pairs(a, b)), minlength=size)
        yield vector(TaskContext.get().partitionId(), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, node = np.zeros(size, np.int64), 0
        for batch in batches:
            for node, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total += np.frombuffer(counts, np.int64)
        yield vector(node // FAN, total)

    def vector(node: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([counts.tobytes()])], ["node", "counts"])

    sums = stored(tokens.select("a", "b").mapInArrow(count, "node long, counts binary"))
    width = (sums.agg(F.max("node")).first()[0] or 0) + 1
    while width > 1:
        sums = sums.groupBy(F.expr(f"node div {FAN}")).applyInArrow(add, "node long, counts binary")
        width = -(-width // FAN)
    total = sums.first()
    return np.frombuffer(total["counts"], np.int64) if total else np.zeros(size, np.int64)


def spelled_groups(aligner: Aligner, a: np.ndarray, b: np.ndarray, here: np.ndarray, there: np.ndarray,
                   rows_a: np.ndarray, rows_b: np.ndarray, names: np.ndarray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``.

    ``names`` holds the digits of each number and the sign behind it, padded with zero bytes.
    """
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[here], last_b[there] = 1, 2
    last_b[rows_b[1:][rows_b[1:] > rows_b[:-1]] - 1] = 3
    groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b > 0) - (last_b > 0)
    before_b = np.concatenate(([0], there + 1))
    signs = np.empty(len(a) + len(b), np.int64)
    signs[np.arange(len(a)) + before_b[groups_a]] = a.astype(np.int64) * 4 + last_a
    signs[np.arange(len(b)) + (here + 1)[groups_b]] = b.astype(np.int64) * 4 + last_b
    letters = names[signs]
    ends = np.concatenate(([0], np.cumsum((letters > 0).sum(axis=1))))[rows_a + rows_b]
    return pa.Array.from_buffers(pa.large_string(), len(rows_a) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters[letters > 0])]).cast(pa.string())


def align_tokenizers(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Align the tokens of both vocabularies in each document (doc_id, text).

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between bytes where
    tokens of both end), ``n_links``, ``n_best`` (links whose pair is the most frequent one of
    its B id in the corpus, ties included), ``count_sum`` (corpus counts of the links' pairs) and
    ``groups``, the ids of each stretch as ``a1,a2|b1;a3|b2,b3``.

    Texts are encoded with a space before them, and special tokens' names are plain text. A text
    that is null or empty, or that the pieces can't spell, has no tokens: its numbers are 0 and
    ``groups`` is empty. Repeated rows count each time; other columns are ignored. The files
    default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.

    Texts are encoded once, and their ids kept. The pairs found are numbered by a minimal perfect
    hash, counted in vectors, and looked up when the stored ids are aligned again.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligner = Aligner(byte_file, piece_file)
    tokens = stored(encoded(docs, byte_file, piece_file, aligner))
    pairs = tokens.where(F.size("pairs") > 0).select(F.explode("pairs").alias("pair")).distinct()
    index = MinimalHash(pairs.toArrow().column(0).to_numpy())
    counts = count_links(tokens, aligner, index)
    best = np.zeros(aligner.sizes[1], np.int64)
    np.maximum.at(best, index.keys % aligner.sizes[1], counts)
    kinds = id_types(aligner)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = np.array([f"{i}{sign}" for i in range(max(aligner.sizes)) for sign in (",", "|", ";", "")], "S")
        written = written.view(np.uint8).reshape(len(written), -1)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                (a, rows_a), (b, rows_b) = (read_ids(rows.column(i + 1), kinds[i]) for i in (0, 1))
                here, there = aligner.links(a, b)
                found = counts[index.find(a[here].astype(np.int64) * aligner.sizes[1] + b[there])]
                bounds = np.searchsorted(here, rows_a)

                def per_row(values: np.ndarray) -> pa.Array:
                    return pa.array(np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds]))

                links = pa.array(np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(rows_a)), pa.array(np.diff(rows_b)), links, links,
                     per_row(found == best[b[there]]), per_row(found),
                     spelled_groups(aligner, a, b, here, there, rows_a, rows_b, written)], names)

    return tokens.select("doc_id", "a", "b").mapInArrow(
        work, ", ".join(f"{name} long" for name in names[:-1]) + ", groups string")
