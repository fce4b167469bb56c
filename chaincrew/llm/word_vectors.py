"""Train and pool word vectors using random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every token has a fixed sparse random index vector. Its word vector is the sum of the index vectors
of its neighbors over the whole corpus, left neighbors in one half and right ones in the other.
Tokens are words, runs of symbols and line breaks, and single characters in scripts without spaces.
Each token is hashed in full into a configurable number of slots per shape, so the table size is
independent of the corpus and unseen words have vectors too. Colliding tokens share a vector.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chaincrew.llm.arrays import (
    pack_keys_with_tail_hash,
    hash_keys_to_slots,
    get_bytes_and_offsets,
    slice_text_batches,
)
from chaincrew.llm.corpus import text_or_empty

SLOT_BITS = 13
N_SHAPES = 4
N_SLOTS = N_SHAPES << SLOT_BITS
INDEX_DIMENSIONS = 32
DIMENSIONS = 2 * INDEX_DIMENSIONS
INDEX_SIGNS = (1, 1, -1, -1)
LAGS = (1, 2, 3)
N_POOLED_FEATURES = DIMENSIONS + len(LAGS) + 2
TOKENS_AT_ONCE = 8192
# Longer runs of non-ASCII bytes are treated as unsegmented text rather than as a single word.
MAX_WORD_BYTES = 40

_SYMBOL, _WORD, _LINE_BREAK, _SPACE = range(4)
_BYTE_KINDS = np.full(256, _SYMBOL, np.uint8)
_BYTE_KINDS[[*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]] = (
    _WORD
)
_BYTE_KINDS[list(b"\n")] = _LINE_BREAK
_BYTE_KINDS[list(b" \t\v\f\r")] = _SPACE
_IS_UPPER_OR_DIGIT = np.isin(
    np.arange(256), list((string.ascii_uppercase + string.digits).encode())
)
# UTF-8 lead bytes of U+3000 to U+9FFF: Chinese and Japanese characters and their punctuation.
_IS_IDEOGRAPH_LEAD_BYTE = np.isin(np.arange(256), range(0xE3, 0xEA))


def train_word_vectors(docs: DataFrame, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """Train one unit vector per slot on all tokens in ``docs``. Unused slots get a zero vector.

    Each token shape has ``2 ** slot_bits`` slots, for a default total of ``N_SLOTS``. Each extra
    bit halves the number of words that share a vector, and doubles the size of both the result
    (8 MB by default) and each task's partial sums (16 MB).

    Each task pre-aggregates its documents and emits at most one row per slot. The sums are
    integers, so the result does not depend on the partitioning.
    """
    if slot_bits < 1:
        raise ValueError("slot_bits must be at least 1")
    n_slots = N_SHAPES << slot_bits
    columns = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_slots, DIMENSIONS), np.int64)
        for batch in slice_text_batches(batches):
            _accumulate_context_vectors(
                sums, *hash_tokens_to_slots(batch["text"], slot_bits)
            )
        used_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([used_slots, *sums[used_slots].T], ["slot", *columns])

    totals = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(
            aggregate_partition,
            ", ".join(f"{name} long" for name in ["slot", *columns]),
        )
        .groupBy("slot")
        .sum(*columns)
        .toArrow()
    )
    vectors = np.zeros((n_slots, DIMENSIONS))
    vectors[totals["slot"].to_numpy()] = np.column_stack(totals.columns[1:])
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return ``N_POOLED_FEATURES`` features per text, all zero for a text with no tokens.

    The features are the mean word vector, the mean cosine similarity at each of the ``LAGS`` (a
    measure of repetition), the norm of the mean vector, and the inverse square root of the token
    count.
    """
    slots, offsets = hash_tokens_to_slots(
        texts, slot_bits=(len(vectors) // N_SHAPES).bit_length() - 1
    )
    sums = np.zeros((len(texts), DIMENSIONS + len(LAGS)))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for chunk_start in range(start, end, TOKENS_AT_ONCE):
            chunk = vectors.take(
                slots[chunk_start : min(chunk_start + TOKENS_AT_ONCE + LAGS[-1], end)],
                0,
            )
            sums[row, :DIMENSIONS] += chunk[:TOKENS_AT_ONCE].sum(axis=0)
            for column, lag in enumerate(LAGS, DIMENSIONS):
                shifted = chunk[lag : lag + TOKENS_AT_ONCE]
                sums[row, column] += np.einsum("ij,ij", chunk[: len(shifted)], shifted)
    n_tokens = np.diff(offsets)[:, None]
    mean = sums[:, :DIMENSIONS] / np.maximum(n_tokens, 1)
    cosines = sums[:, DIMENSIONS:] / np.maximum(n_tokens - LAGS, 1)
    inv_sqrt_count = np.sqrt(n_tokens) / np.maximum(n_tokens, 1)
    pooled = np.hstack(
        [mean, cosines, np.linalg.norm(mean, axis=1, keepdims=True), inv_sqrt_count]
    )
    return pooled.astype(np.float32)


def hash_tokens_to_slots(
    texts: pa.Array, slot_bits: int = SLOT_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return each token's slot and the token offsets delimiting each text."""
    data, text_offsets = get_bytes_and_offsets(texts)
    kinds = _BYTE_KINDS.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[text_offsets] = True
    is_boundary[_find_char_boundaries(data, is_boundary)] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(kinds[boundaries[:-1]] != _SPACE)
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]
    # Token shapes: 0 = lowercase, 1 = capitalized, 2 = capital or digit at both ends, 3 = non-word.
    word_shapes = _IS_UPPER_OR_DIGIT[data[starts]] * (
        1 + _IS_UPPER_OR_DIGIT[data[ends - 1]]
    )
    shapes = np.where(kinds[starts] == _WORD, word_shapes, 3)
    slots = shapes << slot_bits | hash_keys_to_slots(
        pack_keys_with_tail_hash(data, starts, ends), slot_bits
    )
    return slots, starts.searchsorted(text_offsets)


def _find_char_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return character boundaries in non-ASCII runs that are too long or contain an ideograph."""
    positions = np.flatnonzero(data >= 0x80)
    is_run_start = is_boundary[positions] | (data[positions - 1] < 0x80)
    run_ids = np.cumsum(is_run_start)
    is_unsegmented = np.bincount(run_ids) > MAX_WORD_BYTES
    is_unsegmented[run_ids[_IS_IDEOGRAPH_LEAD_BYTE[data[positions]]]] = True
    should_split = is_unsegmented[run_ids]
    char_starts = positions[should_split & (data[positions] >= 0xC0)]
    return np.concatenate(
        [char_starts, positions[should_split & np.roll(is_run_start, -1)] + 1]
    )


@cache
def _index_dimensions(n_slots: int) -> np.ndarray:
    """Return the dimension assigned to each of the ``INDEX_SIGNS`` in each slot's index vector."""
    permutations = (
        np.random.default_rng(0).random((INDEX_DIMENSIONS, n_slots)).argsort(axis=0)
    )
    return permutations[: len(INDEX_SIGNS)].astype(np.uint8)


def _accumulate_context_vectors(
    sums: np.ndarray, slots: np.ndarray, offsets: np.ndarray
) -> None:
    has_previous = np.ones(len(slots) + 1, bool)
    has_previous[offsets] = False
    right_indices = np.flatnonzero(has_previous)
    left = slots[right_indices - 1]
    right = slots[right_indices]
    for targets, neighbors, dimension_offset in (
        (right, left, 0),
        (left, right, INDEX_DIMENSIONS),
    ):
        base_indices = targets * DIMENSIONS + dimension_offset
        for dimensions, sign in zip(_index_dimensions(len(sums)), INDEX_SIGNS):
            np.add.at(sums.ravel(), base_indices + dimensions[neighbors], sign)
