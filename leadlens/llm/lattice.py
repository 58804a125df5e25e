"""Locality-sensitive hashing of unit vectors into the cells of the E8 lattice.

See Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes"
(1982), and Jégou et al., "Query-Adaptive Locality Sensitive Hashing" (2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from leadlens.llm.batches import splitmix64

# The 240 shortest vectors of E8, which are the offsets from a cell to its adjacent cells.
ROOTS = np.array(
    [root for root in product((-1.0, 0.0, 1.0), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if root.count(-0.5) % 2 == 0]
)

# Per-coordinate standard deviation of the projected difference between two vectors at the
# similarity threshold; neighbouring lattice points are 1.41 apart.
_SPREAD = 0.08
_TRIAL_PAIRS = 4096
_CELLS_PER_BATCH = 2**13


def nearest_points(coordinates: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional vector along the last axis."""
    integer_points = _nearest_with_even_sum(coordinates)
    half_points = _nearest_with_even_sum(coordinates - 0.5) + 0.5
    integer_error, half_error = (
        ((coordinates - points) ** 2).sum(axis=-1, keepdims=True)
        for points in (integer_points, half_points)
    )
    return np.where(integer_error <= half_error, integer_points, half_points)


def _nearest_with_even_sum(coordinates: np.ndarray) -> np.ndarray:
    points = np.rint(coordinates)
    errors = coordinates - points
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    parity = points.sum(axis=-1, keepdims=True) % 2
    return points + parity * is_max_error * np.where(errors < 0, -1, 1)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` random projections, each onto `lattices` copies of E8.

    The nearest points in those copies together identify a cell. In each table a vector is hashed to
    its own cell and the `probes` nearest neighbouring cells.
    """

    scale: float
    lattices: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def plan(
        cls,
        cosine: float,
        rows: int,
        miss: float = 1e-4,
        probes: int = 6,
        seed: int = 0,
    ) -> LatticeHash:
        """Choose enough lattices to separate `rows` unrelated vectors, and enough tables for similar ones to collide.

        Two vectors with similarity exactly `cosine` share no cell with probability at most about `miss`.
        """
        if not 0 < cosine < 1 or not 0 < miss < 1:
            raise ValueError(
                "The cosine and the chance of a miss must lie between 0 and 1."
            )
        lattices = max(3, math.ceil(math.log(max(rows, 1), 16)))
        single_table = cls(
            _SPREAD / math.sqrt(2 - 2 * cosine), lattices, probes, 1, seed
        )
        return replace(
            single_table,
            tables=math.ceil(math.log(miss) / math.log(single_table._chance_to_miss())),
        )

    def _chance_to_miss(self) -> float:
        """Estimate one table's false negative rate from random pairs, adding two standard errors."""
        rng = np.random.RandomState(self.seed)
        left = rng.uniform(0, 2, (_TRIAL_PAIRS, self.lattices, 8))
        right = left + rng.normal(0, _SPREAD, left.shape)
        miss_count = (
            1
            + (self._cells(left)[:, :, None] != self._cells(right)[:, None])
            .all(axis=(1, 2))
            .sum()
        )
        return min((miss_count + 2 * math.sqrt(miss_count)) / _TRIAL_PAIRS, 0.99)

    def keys(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell keys. Vectors with different 64-bit `scopes` get different keys."""
        rng = np.random.RandomState(self.seed)
        projection = rng.normal(
            0, self.scale, (unit_vectors.shape[1], self.tables * self.lattices * 8)
        )
        # E8 has period 2 along each axis, so these offsets are uniform within a cell.
        coordinates = (
            unit_vectors @ projection + rng.uniform(0, 2, projection.shape[1])
        ).reshape(-1, self.lattices, 8)
        batches = np.array_split(
            coordinates, math.ceil(len(coordinates) * self.lattices / _CELLS_PER_BATCH)
        )
        cells = np.concatenate([self._cells(batch) for batch in batches]).reshape(
            len(unit_vectors), self.tables, -1
        )
        salts = splitmix64(
            scopes.view(np.uint64)[:, None] + np.arange(self.tables, dtype=np.uint64)
        )
        return (cells + salts[:, :, None]).reshape(len(unit_vectors), -1).view(np.int64)

    def _cells(self, coordinates: np.ndarray) -> np.ndarray:
        """Hash the containing cell and the probed cells. The hash is linear, so each root offset adds a constant."""
        weights = splitmix64(
            np.arange(1, 8 * self.lattices + 1, dtype=np.uint64)
        ).reshape(self.lattices, 8)
        points = nearest_points(coordinates)
        base_hashes = (_to_integer_coordinates(points) * weights).sum(axis=(1, 2))[
            :, None
        ]
        hash_offsets = (weights @ _to_integer_coordinates(ROOTS).T).ravel()
        distance_scores = ((points - coordinates).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), -1
        )
        probe_idx = np.argpartition(distance_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        return np.hstack([base_hashes, base_hashes + hash_offsets[probe_idx]])


def _to_integer_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)
