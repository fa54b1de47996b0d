"""A read-only hash table backed by two arrays, for vectorised lookups."""

import numpy as np

from tillcast.llm.arrays import GOLDEN_RATIO_64


class HashTable:
    """Maps distinct 64-bit keys to positive integers by linear probing, with load factor <= 0.5."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(2 * len(keys) - 1, 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.zeros(1 << self._bits, values.dtype)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._values[slots] == 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 for missing keys."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (values != 0))
        slots = slots[pending]
        while len(pending):
            slots = self._next(slots)
            values[pending] = probed_values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (probed_values != 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def get(self, key: int) -> int:
        """Return the value for a single key, or 0 if it is missing."""
        slot = key * int(GOLDEN_RATIO_64) % 2**64 >> 64 - self._bits
        while (value := self._values.item(slot)) and self._keys.item(slot) != key:
            slot = self._next(slot)
        return value

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray | int) -> np.ndarray | int:
        return (slots + 1) & (len(self._keys) - 1)
