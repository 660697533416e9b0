"""A hash table in NumPy arrays, for looking up many keys at once."""

from __future__ import annotations

import numpy as np

EMPTY = np.int64(-1)


class PairTable:
    """Maps pairs of non-negative 32-bit integers to integers; open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(values) * 3).bit_length())
        self.keys = np.full(1 << self.bits, EMPTY)
        self.values = np.full(1 << self.bits, -1, np.int32)
        keys = self.key(left, right)
        slots, waiting = self.slot(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] == EMPTY]
            first = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            waiting = np.setdiff1d(waiting, first, assume_unique=True)
            slots[waiting] = (slots[waiting] + 1) & ((1 << self.bits) - 1)

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ keys >> 29).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, or -1."""
        pairs = self.key(left, right)
        keys = pairs.ravel()
        slots = self.slot(keys)
        seen = self.keys[slots]
        out = np.where(seen == keys, self.values[slots], np.int32(-1))
        open_ = np.flatnonzero((seen != keys) & (seen != EMPTY))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (seen != EMPTY)]
        return out.reshape(pairs.shape)
