"""Packing of documents into training sequences along a space-filling curve.

Each document is projected to a few dimensions, and its place on a Hilbert curve through
them is its sort key, so that a sequence holds neighbouring documents.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cardwatch.llm.components import stored

#: Dimensions of the projection and bits of the curve's grid along each.
DIMENSIONS, GRID_BITS = 4, 12
#: Strings whose token ids a task remembers before it starts anew.
REMEMBERED = 1_000_000
#: Letters below this code point are mapped one by one; these marks are encoded apart from the letter before them.
LATIN, MARKS = 0x250, ".,;:!?*%#$&"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid point (a row of coordinates below 2**bits) on the Hilbert curve (Skilling 2004)."""
    x = list(points.astype(np.int64).T.copy())
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(x):
            turned = axis >> level & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] = x[0] ^ np.where(turned, low, swapped)
            if i:
                x[i] = axis ^ swapped
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> level & 1
    return key


class TextEncoder(dict):
    """Token ids of whole texts, as bytes of ``dtype`` numbers.

    For tokenizers that cut a text at white space and keep runs of letters apart from all
    else. A text's ids are then those of its parts between spaces, and each distinct part is
    encoded once and remembered. Parts of Latin letters go straight to the vocabulary's
    merges, with each letter mapped as the tokenizer's own first steps map it; other parts
    take its usual way.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._merges = self._tokenizer.model
        first = self._tokenizer.normalizer.normalize_str, self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = {c: first[0](c) for c in map(chr, range(LATIN)) if c.isalpha()}
        self._letters = {ord(c): first[1](low)[0][0] for c, low in letters.items() if len(low) == 1}
        self._usual = {c for c, low in letters.items() if len(low) > 1}

    def __missing__(self, part: str) -> bytes:
        core = part.rstrip(MARKS)
        if len(core) < len(part) and core[-1:].isalpha() and core[-1] not in self._usual:
            found = self[core] + self[part[len(core):]]
        elif part.isalpha() and ord(max(part)) < LATIN and self._usual.isdisjoint(part):
            word = part.translate(self._letters)
            found = self.get(word) if word.isascii() and part != word else None
            if found is None:
                found = array(self.dtype.char, [token.id for token in self._merges.tokenize(word)]).tobytes()
        else:
            found = array(self.dtype.char, self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids and curve key of each row of (doc_id, text)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        directions = np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS), np.float32)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = [encoder.encode(text or "") + end for text in rows.column(1).to_pylist()]
                spots = np.empty((len(ids), DIMENSIONS))
                for i, found in enumerate(ids):
                    distinct = np.unique(np.frombuffer(found, encoder.dtype)) & 0xFFFF
                    spots[i] = directions[distinct].sum(axis=0) / len(distinct) ** 0.5
                grid = np.clip((spots + 4) * (1 << GRID_BITS) / 8, 0, (1 << GRID_BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(hilbert_key(grid, GRID_BITS)), pa.array(ids, pa.binary()),
                     pa.array([encoder.dtype.itemsize] * len(ids), pa.int32())], ["doc_id", "place", "ids", "width"])

    return docs.mapInArrow(work, "doc_id long, place long, ids binary, width int")


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut and join documents (doc_id, text) into sequences of ``length`` tokens.

    A document is its token ids, then ``end_id``; a null or empty text is that id alone.
    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence and the ids themselves as ``token_ids``.

    Documents are range-partitioned by their place on the curve, with the id to tell copies
    apart, and each partition is packed as a stream. What remains at its end is cut into
    sequences whose lengths are powers of two, which need no padding. ``tokenizer_file``
    defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names. Rows with a null id
    or a repeated one are packed like others. Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ordered = (stored(tokenized(docs.select("doc_id", "text"), path, end_id))
               .repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids"))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        pending: list[tuple] = []  # pieces of the sequence that is being filled
        filled = 0

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset,
                             ids.astype(np.int32)))
                offset += len(ids)
            sequence += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc_id, data, width in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                ids, start = np.frombuffer(data, f"<u{width}"), 0
                while start < len(ids):
                    piece = ids[start:start + length - filled]
                    pending.append((doc_id, start, piece, len(ids)))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        close(pending)
                        pending, filled = [], 0
                if len(rows) >= 1000:
                    yield batch_of(rows)
                    rows.clear()
        while pending:
            room, part = 1 << filled.bit_length() - 1, []
            filled -= room
            while room:
                doc_id, start, ids, total = pending.pop(0)
                part.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pending.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(part[-1][2])
            close(part)
        if rows:
            yield batch_of(rows)

    return ordered.mapInArrow(work, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "sequence_id long, offset long, token_ids array<int>")
