"""Bit-sliced Hamming distance comparisons of 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: plane ``b`` is one word holding bit
``b`` of every fingerprint. An XOR with a plane compares one bit of a probe against the whole block,
and carry-save adders accumulate all 64 distances in a few words, one per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from chaincrew.llm.arrays import lengths_to_offsets

LANES = 64
PLANES_PER_STEP = 8
COMPARISONS_PER_BATCH = 16_384

_ALL_LANES_MASK = ~np.uint64(0)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)`` with a Hamming distance of at most ``radius``.

    Only pairs with ``starts[i] <= j < ends[i]`` are considered.
    """
    planes = to_bit_planes(fingerprints)
    n_blocks = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    offsets = lengths_to_offsets(n_blocks)
    for batch_start in range(0, offsets[-1], COMPARISONS_PER_BATCH):
        comparison_ids = np.arange(
            batch_start, min(batch_start + COMPARISONS_PER_BATCH, offsets[-1])
        )
        probe_ids = offsets.searchsorted(comparison_ids, "right") - 1
        blocks = starts[probe_ids] // LANES + comparison_ids - offsets[probe_ids]
        candidate_masks = _build_lane_masks(
            starts[probe_ids], blocks
        ) & ~_build_lane_masks(ends[probe_ids], blocks)
        matched, match_masks = _find_matching_lanes(
            planes, fingerprints[probe_ids], blocks, candidate_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(match_masks))
        yield probe_ids[matched][row], blocks[matched][row] * LANES + lane


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit-plane words indexed by ``[plane, block]``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def _build_lane_masks(start_rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << np.clip(start_rows - blocks * LANES, 0, LANES).astype(
        np.uint64
    )


def _find_matching_lanes(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons with a match within ``radius`` of the probe.

    Only lanes set in ``lane_masks`` are considered. Counters are biased so that they overflow when
    the distance exceeds the radius, which masks out the lane. Blocks with no active lanes are
    pruned every ``PLANES_PER_STEP`` planes.
    """
    counter_width = max(radius.bit_length(), PLANES_PER_STEP.bit_length() - 1)
    bias = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> bit & 1))
        for bit in range(counter_width)
    ]
    active_indices = np.arange(len(probes))
    for first_plane in range(0, 64, PLANES_PER_STEP):
        carries = [
            planes[plane].take(blocks) ^ (probes >> plane & 1) * _ALL_LANES_MASK
            for plane in range(first_plane, first_plane + PLANES_PER_STEP)
        ]
        for bit in range(counter_width):
            counter_bits[bit], carries = _add(counter_bits[bit], carries)
        lane_masks = lane_masks & ~carries[0]
        still_active = np.flatnonzero(lane_masks)
        active_indices, probes, blocks, lane_masks, *counter_bits = (
            values[still_active]
            for values in (active_indices, probes, blocks, lane_masks, *counter_bits)
        )
    return active_indices, lane_masks


def _add(
    counter_bit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add words pairwise into one counter bit, returning the sum and carries for the next bit."""
    if len(addends) == 1:
        return counter_bit ^ addends[0], [counter_bit & addends[0]]
    carries = []
    for a, b in zip(addends[::2], addends[1::2]):
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & counter_bit)
        counter_bit = counter_bit ^ partial_sum
    return counter_bit, carries
