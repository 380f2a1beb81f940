"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z folded to lower case. Nothing is decoded or split in Python: a hash is
the difference of two prefix sums of a polynomial over the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that are hashed at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Hashes the words of text columns, or their first ``longest`` bytes; one instance serves a task."""

    def __init__(self, longest: int | None = None) -> None:
        self._longest = longest
        table = np.random.default_rng(12345).integers(1, 1 << 63, 256, dtype=np.uint64)
        table[65:91] = table[97:123]
        self._letters = table
        self._space = np.zeros(256, bool)
        self._space[[9, 10, 11, 12, 13, 32]] = True
        self._grow(1024)

    def _grow(self, size: int) -> None:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("_power", _BASE), ("_inverse", inverse)):
            values = np.full(size + 1, base, np.uint64)
            values[0] = 1
            setattr(self, name, np.cumprod(values, dtype=np.uint64))

    def blocks(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, word hashes, word offset per row and end) for blocks of rows.

        A null text counts as an empty one.
        """
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
            yield row, *self._hash(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            row = end

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(data)
        if size == 0:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        if size >= len(self._power):
            self._grow(max(size, 2 * len(self._power)))
        inside = ~self._space[data]
        before, after = np.zeros(size, bool), np.zeros(size, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[offsets < size]] = False  # words end where their text ends
        after[offsets[offsets > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        if self._longest:
            ends = np.minimum(ends, starts + self._longest)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self._letters[data] * self._power[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self._inverse[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of one text.

    A text with fewer words has one run, all its words; one without words has none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * factors[i]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
