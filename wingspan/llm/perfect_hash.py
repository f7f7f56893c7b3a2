"""Minimal perfect hashing of whole numbers in flat numpy arrays."""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly; different keys stay different."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


class PerfectHash:
    """Gives each of n different keys its own slot from 0 to n - 1.

    Keys are thrown at a bit array twice their number. Those that hit a bit
    alone keep it, and the rest go on to a further, smaller array. A key's slot is
    the number of bits before its own. A key that was not among the n gets -1 or
    any slot, so callers compare the key that they keep in the slot.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, taken = [], 0
        keys = np.unique(keys.astype(np.uint64))
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = self._place(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = taken + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, before))
            taken = int(before[-1])
            keys = keys[~alone[place]]
        self.n = taken

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2 ** 64)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            place = self._place(keys[left], level, size)
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (words[word] >> bit & np.uint64(1)).astype(bool)
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found
