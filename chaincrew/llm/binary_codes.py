"""Binary quantization for unbiased cosine similarity estimation (RaBitQ; Gao and Long, 2024).

A fixed random rotation is applied to each unit vector, and its code stores one sign bit per
dimension. The correction factor is the cosine similarity between the code and the rotated vector.
The code's dot product with another rotated vector, divided by that factor, is an unbiased estimate
of the two vectors' cosine similarity.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# The error bounds assume high dimensionality, so smaller vectors are projected up to this size.
MIN_CODE_BITS = 64


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Rows must be finite and nonzero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    return unit_vectors.astype(np.float32) @ _build_rotation_matrix(
        unit_vectors.shape[1], seed
    )


def quantize_vectors(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated unit vector."""
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5,
    )


def build_cosine_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Build one estimator vector per code.

    Its dot product with a rotated unit vector estimates that vector's cosine similarity to the
    encoded vector.
    """
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return signs / (factors[:, None] * signs.shape[1] ** 0.5)


def compute_lower_bounds(
    factors: np.ndarray, n_bits: int, min_cosine: float, sigmas: float
) -> np.ndarray:
    """Return the estimate's lower confidence bound per code, for pairs at or above ``min_cosine``.

    The estimation error comes from the components of the code and the query vector that are
    orthogonal to the encoded vector. The rotation randomizes the angle between those components.
    """
    orthogonal_variance = np.maximum(1 - factors**2, 0) * (1 - max(min_cosine, 0) ** 2)
    rounding_tolerance = 1e-4
    return (
        min_cosine
        - sigmas * np.sqrt(orthogonal_variance / (n_bits - 1)) / factors
        - rounding_tolerance
    )


@lru_cache(maxsize=8)
def _build_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    n_bits = max(MIN_CODE_BITS, dimensions + -dimensions % 8)
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, dimensions)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)
