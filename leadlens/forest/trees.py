"""Histogram-based decision trees using Gini impurity, trained and traversed level by level.

Each row has one code per feature: a bin or category index. A *slot* is an index into the one-hot feature
vector, which is never materialized because a split on an indicator only tests for a single code.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from leadlens.forest.settings import ForestSettings

# (tree, row) pairs per batch: large enough to vectorize, small enough to fit in the CPU cache.
PAIRS_PER_BATCH = 2**16

# Three counts of this bit width are packed into one integer, so a single addition sums them all:
# negative (non-buyer) draws, positive (buyer) draws, and distinct sampled rows.
_COUNT_BITS = 21

# Above this many slots per feature, it is faster to skip categories that are too rare to split on.
_WIDE_SLOTS_PER_FEATURE = 5


class FeatureSlots(NamedTuple):
    """Maps each slot to its feature `column`. A row's bin is min(code - low, top), with unsigned wraparound."""

    column: np.ndarray
    low: np.ndarray
    top: np.ndarray

    @classmethod
    def of(
        cls, edge_counts: Sequence[int], category_counts: Sequence[int]
    ) -> FeatureSlots:
        """Build one slot per numeric feature, then one per category, using the smallest dtype with a spare code."""
        code_type = np.min_scalar_type(max([*edge_counts, *category_counts]))
        widths = np.array([*[1] * len(edge_counts), *category_counts])
        low = np.arange(widths.sum()) - (widths.cumsum() - widths).repeat(widths)
        top = np.repeat([*edge_counts, *[1] * len(category_counts)], widths)
        return cls(
            np.arange(len(widths)).repeat(widths),
            low.astype(code_type),
            top.astype(code_type),
        )


class Trees(NamedTuple):
    """A batch of trees stored as parallel node arrays, roots first.

    A row goes to node `left` if its bin in `slot` is at most `cut`, and otherwise to `left + 1`.
    A leaf has a `left` of 0. `share` is the node's weighted positive rate.
    """

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray

    @property
    def roots(self) -> int:
        """The number of trees."""
        return len(self.left) - 2 * np.count_nonzero(self.left)

    def votes(self, codes: np.ndarray, slots: FeatureSlots) -> np.ndarray:
        """Return the sum of leaf probabilities across trees for each row of `codes`."""
        is_internal, num_trees = self.left > 0, self.roots
        # Leaves point to themselves, so finished rows need not be filtered out at every level.
        left = np.where(is_internal, self.left, np.arange(len(is_internal)))
        threshold = np.where(
            is_internal, self.cut.astype(codes.dtype), np.iinfo(codes.dtype).max
        )
        column = pick(slots.column, self.slot)
        low = pick(slots.low, self.slot)
        node = np.arange(num_trees).repeat(len(codes))
        offset = np.tile(np.arange(0, codes.size, codes.shape[1]), num_trees)
        leaves, pair_ids = np.empty_like(node), np.arange(len(node))
        while len(node):
            for _ in range(4):
                bins = pick(codes, pick(column, node) + offset) - pick(low, node)
                node = pick(left, node) + (bins > pick(threshold, node))
            leaves[pair_ids] = node
            active = np.flatnonzero(pick(is_internal, node))
            node, offset, pair_ids = (
                pick(values, active) for values in (node, offset, pair_ids)
            )
        return (
            pick(self.share, leaves)
            .reshape(num_trees, -1)
            .sum(axis=0, dtype=np.float64)
        )

    def contributions(self, codes: np.ndarray, slots: FeatureSlots) -> np.ndarray:
        """Sum the changes in positive rate along each row's decision paths, grouped by split feature."""
        positive_rate = self.share.astype(np.float64)
        sums = np.zeros(codes.size)
        node = np.arange(self.roots).repeat(len(codes))
        offset = np.tile(np.arange(0, codes.size, codes.shape[1]), self.roots)
        while (is_internal := self.left[node] > 0).any():
            node = node[is_internal]
            offset = offset[is_internal]
            slot = self.slot[node]
            flat_index = offset + slots.column[slot]
            child = self.left[node] + (
                pick(codes, flat_index) - slots.low[slot] > self.cut[node]
            )
            sums += np.bincount(
                flat_index, positive_rate[child] - positive_rate[node], codes.size
            )
            node = child
        return sums.reshape(codes.shape)


def grow_trees(
    codes: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    slots: FeatureSlots,
    settings: ForestSettings,
    pos_weight: float,
    rng: np.random.Generator,
) -> Trees:
    """Train one tree per row of `sample_counts`, which holds its bootstrap count for each row of `codes`.

    Each node visits the slots once each, using a random start and stride. It takes the best split in the
    first batch of candidates, and only moves on to the next batch if none of them gives a valid split.
    """
    width = len(slots.column)
    num_candidates = settings.slots_per_split(len(slots.column))
    strides = 1 + np.flatnonzero(np.gcd(np.arange(1, width + 1), width) == 1)
    min_rows = max(settings.min_samples_split, 2 * settings.min_samples_leaf)
    is_wide = width > _WIDE_SLOTS_PER_FEATURE * codes.shape[1]
    usable = (
        _UsableSlots.of(
            codes[sample_counts.any(axis=0)], slots, settings.min_samples_leaf, strides
        )
        if is_wide
        else None
    )

    # One entry per sampled (tree, row) pair. A node's entries are contiguous, starting at `begin`.
    tree_ids, row = np.nonzero(sample_counts)
    offsets = row * codes.shape[1]
    draws = sample_counts[tree_ids, row].astype(np.int64)
    packed_counts = (draws << _COUNT_BITS * labels[row].astype(np.int64)) + (
        1 << 2 * _COUNT_BITS
    )
    num_nodes = len(sample_counts)
    trees = Trees(
        *(
            np.zeros(num_nodes + 2 * len(row), dtype)
            for dtype in ("i4", "i2", "i4", "f4")
        )
    )
    ids, totals = np.arange(num_nodes), np.zeros(num_nodes, np.int64)
    np.add.at(totals, tree_ids, packed_counts)
    depth, tried, start, stride = np.zeros((4, num_nodes), np.intp)
    begin = tree_ids.searchsorted(ids)
    prior_rate = _weighted_positive_rate(
        np.array([len(labels) - labels.sum() + (labels.sum() << _COUNT_BITS)]),
        pos_weight,
        0,
    )

    while True:
        trees.share[ids] = _weighted_positive_rate(totals, pos_weight, prior_rate)
        negatives, positives, rows = _unpack_counts(totals)
        can_split = (
            (negatives > 0) & (positives > 0) & (rows >= min_rows) & (tried < width)
        )
        can_split &= depth < (settings.max_depth or np.inf)
        if not can_split.any():
            return Trees(*(values[:num_nodes] for values in trees))
        ids, totals, depth, tried, start, stride = (
            v[can_split] for v in (ids, totals, depth, tried, start, stride)
        )
        begin, sizes = begin[can_split], rows[can_split]

        start = np.where(tried, start, rng.integers(width, size=len(ids)))
        stride = np.where(
            tried, stride, pick(strides, rng.integers(len(strides), size=len(ids)))
        )
        if usable is None:
            active, candidates = (
                np.arange(len(ids)),
                (start + (tried + np.arange(num_candidates)[:, None]) * stride) % width,
            )
        else:
            active, candidates = usable.among(
                start + tried * stride, stride, num_candidates
            )
        tried += num_candidates
        if not len(active):
            continue
        sizes = sizes[active]
        entries = _concat_ranges(begin[active], sizes)
        offset = pick(offsets, entries)
        counts = pick(packed_counts, entries)
        histogram, bin_offsets = _histogram(
            codes, sizes, offset, counts, slots, candidates
        )
        split, best, threshold, left = _find_best_splits(
            histogram,
            bin_offsets,
            totals[active],
            settings.min_samples_leaf,
            pos_weight,
        )
        if not len(parents := active[split]):
            continue
        trees.slot[ids[parents]], trees.cut[ids[parents]] = (
            candidates.ravel()[best],
            threshold,
        )
        trees.left[ids[parents]] = children = num_nodes + 2 * np.arange(len(parents))
        num_nodes += 2 * len(parents)

        # Partition each node's entries so that those of the left child come first.
        thresholds = np.full(len(active), np.iinfo(codes.dtype).max, codes.dtype)
        left_sizes = sizes.copy()
        thresholds[split], left_sizes[split] = threshold, _unpack_counts(left)[2]
        column, low = (pick(values, trees.slot[ids[active]]) for values in slots[:2])
        goes_right = pick(codes, column.repeat(sizes) + offset) - low.repeat(
            sizes
        ) > thresholds.repeat(sizes)
        middle = begin[active] + left_sizes
        for source, target in (
            (~goes_right, (begin[active], left_sizes)),
            (goes_right, (middle, sizes - left_sizes)),
        ):
            source = np.flatnonzero(source)
            target = _concat_ranges(*target)
            offsets[target], packed_counts[target] = pick(offset, source), pick(
                counts, source
            )

        # Replace each split node with its left child and append the right children.
        begin = np.concatenate([begin, middle[split]])
        right = totals[parents] - left
        ids[parents], totals[parents], depth[parents], tried[parents] = (
            children,
            left,
            depth[parents] + 1,
            0,
        )
        ids, totals = np.concatenate([ids, children + 1]), np.concatenate(
            [totals, right]
        )
        depth, tried, start, stride = (
            np.concatenate([v, v[parents]]) for v in (depth, tried, start, stride)
        )


class _UsableSlots(NamedTuple):
    """The slots eligible for splitting, and each stride's inverse modulo the feature vector width."""

    is_usable: np.ndarray
    slots: np.ndarray
    inverses: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, slots: FeatureSlots, min_leaf: int, strides: np.ndarray
    ) -> _UsableSlots:
        """Exclude categories with fewer than `min_leaf` rows. `strides` must list every stride coprime to the width."""
        width = len(slots.column)
        is_usable = np.ones(width, bool)
        for column, count in enumerate(np.bincount(slots.column)):
            if count > 1:
                values = codes[:, column]
                is_usable[slots.column == column] = (
                    np.bincount(values[values < count], minlength=count) >= min_leaf
                )
        # By Euler's theorem, the modular inverse is stride ** (len(strides) - 1) % width.
        power = np.ones_like(strides)
        inverses = np.zeros(width + 1, np.intp)
        for bit in f"{len(strides) - 1:b}":
            power = power * power % width * (strides if bit == "1" else 1) % width
        inverses[strides] = power
        return cls(is_usable, np.flatnonzero(is_usable), inverses)

    def among(
        self, start: np.ndarray, stride: np.ndarray, num_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with usable candidate slots, and a column of those per node, padded with the first."""
        width = len(self.is_usable)
        if len(self.slots) < num_candidates:
            steps = (
                (self.slots[:, None] + width - start % width)
                * pick(self.inverses, stride)
                % width
            )
        else:
            steps = np.arange(num_candidates)[:, None]
            steps = np.where(
                pick(self.is_usable, (start + steps * stride) % width),
                steps,
                num_candidates,
            )
        num_usable = (steps < num_candidates).sum(axis=0)
        active = num_usable.nonzero()[0]
        steps = np.sort(steps[:, active], axis=0)[: num_usable.max()]
        return (
            active,
            (
                start[active]
                + np.where(steps < num_candidates, steps, steps[:1]) * stride[active]
            )
            % width,
        )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    ends = sizes.cumsum()
    return np.arange(ends[-1]) + (starts + sizes - ends).repeat(sizes)


def _histogram(
    codes: np.ndarray,
    sizes: np.ndarray,
    offset: np.ndarray,
    counts: np.ndarray,
    slots: FeatureSlots,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed counts per bin and each candidate slot's offset into them. `candidates` has a column per node."""
    column, low, top = (pick(values, candidates) for values in slots)
    bin_offsets = np.concatenate([[0], np.cumsum(top.ravel().astype(np.intp) + 1)])
    histogram = np.zeros(bin_offsets[-1], np.int64)
    for i, first_bin in enumerate(bin_offsets[:-1].reshape(candidates.shape)):
        bins = pick(codes, column[i].repeat(sizes) + offset) - low[i].repeat(sizes)
        np.add.at(
            histogram,
            first_bin.repeat(sizes) + np.minimum(bins, top[i].repeat(sizes)),
            counts,
        )
    return histogram, bin_offsets


def _find_best_splits(
    histogram: np.ndarray,
    bin_offsets: np.ndarray,
    totals: np.ndarray,
    min_leaf: int,
    pos_weight: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the splittable nodes with their best candidate index, threshold bin and packed left-child counts."""
    bins = np.flatnonzero(histogram > 0)
    candidate = pick(np.arange(len(bin_offsets) - 1).repeat(np.diff(bin_offsets)), bins)
    # A split may follow any non-empty bin except a candidate's last. Overflows in the cumulative sums cancel out.
    splits = np.flatnonzero(candidate[:-1] == candidate[1:])
    parent_counts = np.tile(totals, (len(bin_offsets) - 1) // len(totals))
    candidate = pick(candidate, splits)
    left = pick(pick(histogram, bins).cumsum(), splits) - pick(
        parent_counts.cumsum() - parent_counts, candidate
    )
    impurity = np.zeros(len(splits))
    for negatives, positives, rows in map(
        _unpack_counts, (left, pick(parent_counts, candidate) - left)
    ):
        impurity += np.where(
            rows < min_leaf,
            np.inf,
            positives * negatives / (positives * pos_weight + negatives),
        )
    node = candidate - candidate // len(totals) * len(totals)
    min_impurity = np.full(len(totals), np.finfo(float).max)
    best = np.full(len(totals), len(splits))
    np.minimum.at(min_impurity, node, impurity)
    tied = np.flatnonzero(impurity == pick(min_impurity, node))
    np.minimum.at(best, node[tied], tied)
    parents = np.flatnonzero(best < len(splits))
    best = best[parents]
    return (
        parents,
        candidate[best],
        bins[splits[best]] - bin_offsets[candidate[best]],
        left[best],
    )


def _unpack_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = 2**_COUNT_BITS - 1
    return tallies & mask, tallies >> _COUNT_BITS & mask, tallies >> 2 * _COUNT_BITS


def _weighted_positive_rate(
    tallies: np.ndarray, pos_weight: float, default: float | np.ndarray
) -> np.ndarray:
    negatives, positives, _ = _unpack_counts(tallies)
    weight = positives * pos_weight + negatives
    return np.divide(
        positives * pos_weight,
        weight,
        out=np.full(len(tallies), default, float),
        where=weight > 0,
    )


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `values.take(places)` for indices known to be in bounds; "wrap" is by far the fastest mode."""
    return values.take(places, mode="wrap")
