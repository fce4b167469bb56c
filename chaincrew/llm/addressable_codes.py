"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest bits of every value, level 1 the next bits of values that need more, and
so on. Each level has a continuation bitmap. A value's rank (the number of set bits before its
position) is its index in the next level. A rank directory makes rank queries constant-time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chaincrew.llm.arrays import lengths_to_offsets

CHUNK_WIDTHS = (8, 4, 4, 8, 8)
WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * WORDS_PER_RANK


class DacLevel(NamedTuple):
    """A level of ``size`` chunks of ``width`` bits. The last level's bitmap and ranks are empty.

    `decode_at` only calls ``take`` on the arrays, so they may be file-backed views.
    """

    width: int
    size: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray


def validate_chunk_widths(widths: Sequence[int]) -> None:
    if sum(widths) != 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("Chunk widths must be 1, 2, 4 or 8 and add up to 32")


def encode_levels(
    values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS
) -> list[DacLevel]:
    levels, remaining = [], values.astype(np.uint32)
    for width in widths:
        chunks = _pack_chunks(remaining.astype(np.uint8) & (1 << width) - 1, width)
        remaining >>= width
        has_more = remaining != 0
        size = len(remaining)
        remaining = remaining[has_more]
        bitmap, ranks = _build_ranked_bitmap(
            has_more if len(remaining) else has_more[:0]
        )
        levels.append(DacLevel(width, size, chunks, bitmap, ranks))
        if not len(remaining):
            break
    return levels


def decode_levels(levels: Sequence[DacLevel]) -> np.ndarray:
    """Decode all values in their original order."""
    decoded = None
    for level in reversed(levels):
        values = _unpack_chunks(np.asarray(level.chunks), level.width)[
            : level.size
        ].astype(np.uint32)
        if decoded is not None:
            has_more = np.unpackbits(
                np.asarray(level.bitmap).view(np.uint8), bitorder="little"
            )
            values[has_more[: level.size].view(bool)] |= decoded << level.width
        decoded = values
    return decoded


def decode_at(levels: Sequence[DacLevel], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``. Each reads one chunk, bitmap block and rank per level."""
    level, *next_levels = levels
    bit_offsets = indices * level.width
    chunks = level.chunks.take(bit_offsets >> 3) >> (bit_offsets & 7)
    values = (chunks & (1 << level.width) - 1).astype(np.uint32)
    if next_levels:
        has_more, ranks = _get_bits_and_ranks(level, indices)
        values[has_more] |= decode_at(next_levels, ranks[has_more]) << level.width
    return values


def _get_bits_and_ranks(
    level: DacLevel, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    blocks, bit_offsets = np.divmod(indices, _BITS_PER_RANK)
    words = level.bitmap.take(
        blocks[:, None] * WORDS_PER_RANK + np.arange(WORDS_PER_RANK)
    )

    def rank_in_block(offsets: np.ndarray) -> np.ndarray:
        n_bits = np.clip(
            offsets[:, None] - 64 * np.arange(WORDS_PER_RANK), 0, 64
        ).astype(np.uint64)
        return np.bitwise_count(words & ~(~np.uint64(0) << n_bits)).sum(
            axis=1, dtype=np.int64
        )

    local_ranks = rank_in_block(bit_offsets)
    return (
        rank_in_block(bit_offsets + 1) > local_ranks,
        level.ranks.take(blocks) + local_ranks,
    )


def _build_ranked_bitmap(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.pad(bits, (0, -len(bits) % _BITS_PER_RANK))
    bitmap = np.packbits(padded, bitorder="little").view("<u8")
    block_popcounts = np.bitwise_count(bitmap).reshape(-1, WORDS_PER_RANK).sum(axis=1)
    return bitmap, lengths_to_offsets(block_popcounts)[:-1].astype("<u4")


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    padded = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    lanes = [
        padded[lane::chunks_per_byte] << lane * width for lane in range(chunks_per_byte)
    ]
    return np.bitwise_or.reduce(lanes)


def _unpack_chunks(packed: np.ndarray, width: int) -> np.ndarray:
    lanes = [packed >> shift & (1 << width) - 1 for shift in range(0, 8, width)]
    return np.stack(lanes, axis=1).ravel()
