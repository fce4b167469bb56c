"""A compact hash table for short strings with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaincrew.llm.arrays import (
    PACKED_BYTES,
    hash_keys_to_slots,
    pack_keys,
    get_bytes_and_offsets,
)

MISSING = -1


class StringHashTable:
    """Maps up to ``capacity`` strings to sequential ids in insertion order.

    Uses open addressing and stores each full string in 16 bytes, so lookups have no false positives.
    """

    def __init__(self, capacity: int) -> None:
        self.size = 0
        self._bits = (2 * capacity).bit_length() or 1
        self._numbers = np.full(1 << self._bits, MISSING, np.int32)
        self._keys = np.zeros((2, capacity), np.uint64)

    @staticmethod
    def can_hold(strings: pa.Array) -> np.ndarray:
        return pc.binary_length(strings).to_numpy() <= PACKED_BYTES

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the id of each string, or ``MISSING`` if it is not in the table."""
        keys, slots = self._keys_and_slots(strings)
        pending_idx = np.flatnonzero(self._numbers[slots] != MISSING)
        while len(pending_idx):
            stored_keys = self._keys.take(self._numbers[slots[pending_idx]], axis=1)
            pending_idx = pending_idx[
                (stored_keys != keys.take(pending_idx, axis=1)).any(axis=0)
            ]
            slots[pending_idx] = (slots[pending_idx] + 1) % len(self._numbers)
            pending_idx = pending_idx[self._numbers[slots[pending_idx]] != MISSING]
        return self._numbers[slots]

    def add(self, strings: pa.Array) -> None:
        """Insert strings. They must be distinct, satisfy `can_hold` and not already be present."""
        keys, slots = self._keys_and_slots(strings)
        pending_ids = np.arange(self.size, self.size + len(strings))
        self._keys[:, pending_ids] = keys
        self.size += len(strings)
        while len(pending_ids):
            is_free = self._numbers[slots] == MISSING
            self._numbers[slots[is_free]] = pending_ids[is_free]
            has_collision = self._numbers[slots] != pending_ids
            pending_ids = pending_ids[has_collision]
            slots = (slots[has_collision] + 1) % len(self._numbers)

    def _keys_and_slots(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(strings)
        keys = pack_keys(data, offsets[:-1], offsets[1:])
        return keys, hash_keys_to_slots(keys, self._bits)
