"""Moving between Arrow batches and NumPy arrays inside a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
PACKED_BYTES = 15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Odd multipliers with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def iter_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` of text each. No text is cut."""
    if len(texts):
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
        yield from pairwise([0, *cuts.tolist(), len(texts)])


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that are small enough for per-byte working arrays."""
    for batch in batches:
        for start, end in iter_slice_bounds(batch["text"]):
            yield batch[start:end]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between the texts, from 0."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `list_array`, but each row is the bytes that its values take up."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `list_array`. A null list counts as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def pack_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two 64-bit words per byte range, which hold its length and first ``PACKED_BYTES`` bytes."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    word_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.minimum(ends - starts, 255)
    head = word_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = word_at[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return np.stack([head, tail | lengths.astype(np.uint64) << 56])


def pack_keys_with_tail_hash(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Like `packed_keys`, but all further bytes of a longer range are hashed into its key."""
    keys = pack_keys(data, starts, ends)
    longer = np.flatnonzero(ends - starts > PACKED_BYTES)
    n_pieces = (ends[longer] - starts[longer] - 1) // PACKED_BYTES
    owners = longer.repeat(n_pieces)
    places = (
        1 + np.arange(len(owners)) - lengths_to_offsets(n_pieces)[:-1].repeat(n_pieces)
    )
    pieces = pack_keys(data, starts[owners] + places * PACKED_BYTES, ends[owners])
    placed = np.stack([hash_keys_to_slots(pieces, 64), places]).view(np.uint64)
    np.add.at(keys[0], owners, hash_keys_to_slots(placed, 64).view(np.uint64))
    return keys


def hash_keys_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash `packed_keys` to numbers of ``bits`` bits."""
    mixed = keys[0] * _HASH_MULTIPLIERS[0] + keys[1] * _HASH_MULTIPLIERS[1]
    return ((mixed ^ mixed >> 32) * _HASH_MULTIPLIERS[0] >> 64 - bits).astype(np.int64)


def find_group_starts(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """The first row of each run of equal ``keys``."""
    changes = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys``, so that no group lies in two of them."""
    waiting = []
    for batch in batches:
        rows = pa.concat_batches([*waiting, batch])
        last_start = find_group_starts(rows, keys)[-1]
        waiting = [rows[last_start:]]
        if last_start:
            yield rows[:last_start]
    yield from waiting
