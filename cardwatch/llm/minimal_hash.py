"""A minimal perfect hash of 64-bit keys, with its keys for verification."""

from __future__ import annotations

import numpy as np

from cardwatch.llm.words import mix

#: Places per key that is still to be placed on a level.
ROOM = 2


class MinimalHash:
    """Gives each of n distinct non-negative keys its own number below n (Limasset et al. 2017).

    Each level is a bit array. A key owns the bit that it alone is hashed to, and keys that meet
    go to the next level. A key's number is the count of bits before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        left, taken = np.unique(keys).astype(np.uint64), 0
        self._levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.keys = np.full(len(left), -1, np.int64)
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            place = self._place(left, len(self._levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            before = taken + np.concatenate(([0], before))
            self._levels.append((size, words, before))
            owned = alone[place]
            self.keys[self._number(place[owned], words, before)] = left[owned]
            left, taken = left[~owned], int(before[-1])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _number(place: np.ndarray, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        below = words[place >> 6] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
        return before[place >> 6] + np.bitwise_count(below)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for keys that are not held."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, words, before) in enumerate(self._levels):
            place = self._place(keys[left].astype(np.uint64), level, size)
            owned = words[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) == 1
            found[left[owned]] = self._number(place[owned], words, before)
            left = left[~owned]
        found[found >= 0] = np.where(self.keys[found[found >= 0]] == keys[found >= 0], found[found >= 0], -1)
        return found
