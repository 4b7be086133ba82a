"""Merge ranks of symbol pairs, held in a hash table that numpy probes in bulk."""

from __future__ import annotations

import numpy as np

NO_MERGE = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Open-addressing table from (left symbol, right symbol) to a rank and the
    symbol that replaces the pair.  Symbols are ints below 2**31; negative ones
    stand for padding and never merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        bits = max(4, int(4 * max(1, len(left))).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._entry = np.zeros(1 << bits, np.int32)
        self._rank = np.append(rank.astype(np.int32), NO_MERGE)
        self._merged = np.append(merged.astype(np.int32), np.int32(-1))
        keys = self._key(left, right)
        todo, slot = np.arange(len(keys)), self._home(keys)
        while len(todo):
            free = self._keys[slot[todo]] == -1
            first = todo[free][np.unique(slot[todo[free]], return_index=True)[1]]
            self._keys[slot[first]], self._entry[slot[first]] = keys[first], first
            todo = todo[self._keys[slot[todo]] != keys[todo]]
            slot[todo] = (slot[todo] + 1) & self._mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 31) | right.astype(np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Entry number of each pair; -1 (usable as an index into ranks) where it never merges."""
        keys = self._key(left, right).ravel()
        keys[((left < 0) | (right < 0)).ravel()] = -2
        slot = self._home(keys)
        seen = self._keys[slot]
        out = np.where(seen == keys, self._entry[slot], -1)
        todo = np.flatnonzero((seen != keys) & (seen != -1))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & self._mask
            seen = self._keys[slot[todo]]
            hit = seen == keys[todo]
            out[todo[hit]] = self._entry[slot[todo[hit]]]
            todo = todo[~hit & (seen != -1)]
        return out.reshape(np.shape(left))

    def rank(self, entry: np.ndarray) -> np.ndarray:
        return self._rank[entry]

    def merged(self, entry: np.ndarray) -> np.ndarray:
        return self._merged[entry]
