"""A packed layout of a small group of trees for fast batch inference.

The top levels have few nodes, so they are evaluated for all rows at once using bitsets. Deeper levels
are traversed per row, with two lookups per level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadlens.forest.trees import FeatureSlots, Trees, pick

# Big enough to vectorize, small enough to fit in cache. A power of two would map all slots to the same cache lines.
_ROWS_PER_BATCH = 10_000
_TRAVERSALS_PER_BATCH = 20_000

_TOP_LEVELS = 8
_BIN_BITS = 15
_CELL_BITS = 24


class PackedTrees(NamedTuple):
    """Trees evaluated against a matrix of bins with shape (used slots, input rows).

    Each entry in `steps` bit-packs a node's left child, the headroom above its split threshold, and its
    slot's offset in the matrix. Adding a bin above the threshold carries into the child index, selecting
    the right child. Leaves point to themselves. `shares` holds leaf values and is negative at split nodes.

    `top_tests` and `top_ends` have one column per tree and one row per path through the top levels.
    `top_tests` indexes the distinct `tests` (slot and threshold), and `top_ends` holds the node reached.
    """

    used_slots: np.ndarray
    steps: np.ndarray
    shares: np.ndarray
    tests: np.ndarray
    top_tests: np.ndarray
    top_ends: np.ndarray

    @classmethod
    def of(cls, tree_groups: Sequence[Trees]) -> PackedTrees:
        """Merge and pack groups of trees, which must total at most a few million nodes."""
        sizes = [len(group.left) for group in tree_groups]
        offsets = np.cumsum([0, *sizes[:-1]])
        slot, threshold, left, value = map(np.concatenate, zip(*tree_groups))
        is_split = left > 0
        is_used = np.bincount(slot) > 0
        left = np.where(is_split, left + offsets.repeat(sizes), np.arange(len(left)))
        slot = pick(is_used.cumsum() - 1, slot)
        threshold = np.where(is_split, threshold, 2**_BIN_BITS - 1)
        steps = (
            (((left + 1) << _BIN_BITS) - 1 - threshold) << _CELL_BITS
        ) + slot * _max_batch_rows(is_used.sum())
        level_tests = []
        frontier = np.concatenate(
            [
                offset + np.arange(group.roots)
                for offset, group in zip(offsets, tree_groups)
            ]
        )[None]
        for _ in range(_TOP_LEVELS):
            level_tests.append(
                (slot[frontier] << _BIN_BITS) + threshold[frontier] * is_split[frontier]
            )
            frontier = np.concatenate(
                [left[frontier], left[frontier] + is_split[frontier]]
            )
        tests, top_tests = np.unique(np.concatenate(level_tests), return_inverse=True)
        top_tests = top_tests.reshape(-1, frontier.shape[1]).astype("i4")
        return cls(
            np.flatnonzero(is_used),
            steps,
            np.where(is_split, -1, value),
            tests,
            top_tests,
            frontier.astype("i4"),
        )

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.top_ends.shape[1]

    @property
    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The unpacked node arrays: index into `used_slots`, split threshold, left child and `shares`."""
        step = self.steps >> _CELL_BITS
        slot = (self.steps & (2**_CELL_BITS - 1)) // _max_batch_rows(
            len(self.used_slots)
        )
        return slot, ~step & (2**_BIN_BITS - 1), step >> _BIN_BITS, self.shares

    def votes(self, codes: np.ndarray, slots: FeatureSlots) -> np.ndarray:
        """Return the sum of votes per row, matching `Trees.votes`. `codes` must not be empty."""
        blocks = np.array_split(
            codes, math.ceil(len(codes) / _max_batch_rows(len(self.used_slots)))
        )
        return np.concatenate([self._block_votes(block, slots) for block in blocks])

    def _block_votes(self, codes: np.ndarray, slots: FeatureSlots) -> np.ndarray:
        column, low, max_bin = (values[self.used_slots] for values in slots)
        num_rows = len(codes)
        bins = codes.T.copy()[column]
        bins[max_bin == 1] = bins[max_bin == 1] != low[max_bin == 1, None]
        bin_matrix = np.empty(
            (len(bins), _max_batch_rows(len(bins))), np.min_scalar_type(max_bin.max())
        )
        bin_matrix[:, :num_rows] = bins
        slot, threshold = np.divmod(self.tests, 2**_BIN_BITS)
        test_results = np.packbits(
            bin_matrix[slot, :num_rows] > threshold.astype(bin_matrix.dtype)[:, None],
            axis=1,
        )

        trees_per_batch = min(self.size, _TRAVERSALS_PER_BATCH // num_rows)
        votes = np.zeros(num_rows)
        row_ids = np.tile(np.arange(num_rows), trees_per_batch)
        for start in range(0, self.size, trees_per_batch):
            paths = _top_level_paths(
                test_results,
                self.top_tests[:, start : start + trees_per_batch],
                num_rows,
            )
            node_ids = np.concatenate(
                list(
                    map(
                        pick,
                        self.top_ends.T[start : start + trees_per_batch].astype(
                            np.intp
                        ),
                        paths,
                    )
                )
            )
            for leaf_values in self._leaf_shares(node_ids, row_ids, bin_matrix).reshape(
                -1, num_rows
            ):
                votes += leaf_values
        return votes

    def _leaf_shares(
        self, node_ids: np.ndarray, row_ids: np.ndarray, bin_matrix: np.ndarray
    ) -> np.ndarray:
        """Return the value of the leaf each row reaches from its starting node."""
        leaf_values = pick(self.shares, node_ids)
        active = (leaf_values < 0).nonzero()[0]
        node_ids = pick(node_ids, active)
        while len(active):
            offsets = pick(row_ids, active)
            for _ in range(4):
                node_ids = pick(self.steps, node_ids)
                flat_indices = node_ids & (2**_CELL_BITS - 1)
                flat_indices += offsets
                node_ids >>= _CELL_BITS
                node_ids += pick(bin_matrix, flat_indices)
                node_ids >>= _BIN_BITS
            leaf_values[active] = node_values = pick(self.shares, node_ids)
            still_active = (node_values < 0).nonzero()[0]
            node_ids = pick(node_ids, still_active)
            active = pick(active, still_active)
        return leaf_values


def _max_batch_rows(num_slots: int) -> int:
    return min(_ROWS_PER_BATCH, 2**_CELL_BITS // num_slots)


def _top_level_paths(
    test_results: np.ndarray, tests: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return a bitmask per tree and row, with a bit set for each top level where the row branches right.

    `test_results` holds one bit per test and row.
    """
    node_bitsets = np.empty(
        (2**_TOP_LEVELS, tests.shape[1], test_results.shape[1]), np.uint8
    )
    node_bitsets[0], paths = 255, np.zeros((tests.shape[1], num_rows), np.uint8)
    for width in (2**level for level in range(_TOP_LEVELS)):
        left = node_bitsets[:width]
        right = node_bitsets[width : 2 * width]
        test_results.take(
            tests[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap"
        )
        right &= left
        left ^= right
        paths += (
            np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=num_rows) * width
        )
    return paths
