"""Vector validation and normalisation helpers shared by the embedding operators."""

from __future__ import annotations

import numpy as np


def is_valid_vector(vector: str) -> str:
    """Build a SQL predicate that rejects null, empty and zero vectors, and any with null or non-finite components."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = f"forall({vector}, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return f"coalesce({all_finite} AND exists({vector}, x -> x <> 0), false)"


def to_unit_vectors(vectors: np.ndarray | list) -> np.ndarray:
    """Stack vectors of the same dimension into a float64 matrix and L2-normalise each row."""
    matrix = np.stack(vectors).astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
