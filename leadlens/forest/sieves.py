"""Approximate bitset scoring with bounded error, for rows sorted by similarity.

A block of adjacent rows traverses a tree as one bitset, which is split at each internal node. In a
larger sorted table, adjacent rows are more similar, so a block visits fewer nodes and costs less per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from leadlens.forest.panels import PackedTrees
from leadlens.forest.trees import FeatureSlots, pick

# Each tree's vote is quantized to the nearest integer on a scale from 0 to POINTS.
_POINT_BITS = 6
POINTS = 2**_POINT_BITS - 1

# A bitset has eight 64-bit words, so that their one-byte nonzero flags fit exactly in one word.
_ROWS_PER_SET = 512
_WORDS_PER_SET = 8
_SETS_AT_ONCE = _TREES_AT_ONCE = 32
_ROWS_AT_ONCE = _SETS_AT_ONCE * _ROWS_PER_SET
_DIVISIONS_AT_ONCE = 4096
_ANSWER_BYTES = 2**25

# Bit offsets of the tree, bitset and test fields in a packed step. The low bits hold the left child.
_TREE_AT, _SET_AT, _TEST_AT = 30, 35, 40

# Above either limit, row-by-row traversal is cheaper.
_MOST_TESTS = 2048
_MOST_DIVISIONS_PER_VOTE = 1
_TRIAL_SETS = 8

_CLASSES_PER_NUMBER = 4
# Trees try categorical and binary features early, roughly as if they explained this much more label variance.
_CATEGORY_BONUS = 0.005


class CoarseFeature(NamedTuple):
    """A coarse bucketing of the feature in `column`; `classes` maps each code to its bucket."""

    column: int
    classes: np.ndarray


def rank_coarse_features(
    counts: np.ndarray, slots: FeatureSlots
) -> list[CoarseFeature]:
    """Bucket each feature and rank by explained label variance per bit of entropy, highest first.

    Trees split on those features first. `counts` has a row (column, code, rows, positives) per code in the sample.
    """
    features, scores = [], []
    for column, last_slot in enumerate(np.bincount(slots.column).cumsum() - 1):
        _, code, rows, positives = counts[counts[:, 0] == column].clip(0).T
        freqs = np.bincount(code, rows) / rows.sum()
        buckets = np.arange(len(freqs))
        if slots.top[last_slot] > _CLASSES_PER_NUMBER:
            buckets = ((freqs.cumsum() - freqs / 2) * _CLASSES_PER_NUMBER).astype(int)
        base_rate = positives.sum() / rows.sum()
        sizes = np.bincount(buckets[code], rows)
        freqs = sizes[sizes > 0] / rows.sum()
        rates = np.bincount(buckets[code], positives)[sizes > 0] / sizes[sizes > 0]
        explained = (
            freqs @ (rates - base_rate) ** 2 / (base_rate * (1 - base_rate) or 1)
        )
        features.append(CoarseFeature(column, buckets))
        scores.append(
            (explained + _CATEGORY_BONUS * (slots.top[last_slot] <= 2))
            / (-freqs @ np.log2(freqs) or np.inf)
        )
    return sorted(features, key=lambda feature: -scores[feature.column])


def likeness(
    codes: np.ndarray,
    slots: FeatureSlots,
    coarse_features: Iterable[CoarseFeature] = (),
) -> np.ndarray:
    """Return a sort key that clusters rows that take the same branch at most splits.

    `coarse_features` come first, in reflected Gray code order so that only one changes at a time. The
    features with the fewest bins per slot follow, since splits sample every slot equally often.
    """
    key = np.zeros(len(codes), np.int64)
    cardinality = 1
    for column, buckets in coarse_features:
        if (cardinality := cardinality * (size := int(buckets[-1]) + 1)) >= 2**63:
            return key
        bucket = buckets.take(codes[:, column], mode="clip")
        key = key * size + np.where(key & 1, size - 1 - bucket, bucket)
    last_slots = np.bincount(slots.column).cumsum() - 1
    sizes = slots.low[last_slots].astype(int) + slots.top[last_slots] + 1
    for column in np.lexsort([sizes, slots.top[last_slots]]):
        if (cardinality := cardinality * int(sizes[column])) >= 2**63:
            break
        key = key * sizes[column] + np.minimum(codes[:, column], sizes[column] - 1)
    return key


def can_use_bitsets(row_count: int, slots: FeatureSlots) -> bool:
    """Check whether there are enough rows, and few enough split thresholds, for bitset scoring."""
    return row_count >= _ROWS_AT_ONCE and slots.top.sum() <= _MOST_TESTS


def should_use_bitsets(
    trees: PackedTrees, codes: np.ndarray, slots: FeatureSlots
) -> bool:
    """Check whether adjacent rows are similar enough for bitset scoring, using blocks sampled across `codes`."""
    if not can_use_bitsets(len(codes), slots):
        return False
    sample = np.concatenate(
        [
            part[len(part) // 2 :][:_ROWS_PER_SET]
            for part in np.array_split(codes, _TRIAL_SETS)
        ]
    )
    _, num_splits = BitsetScorer.of(trees, slots).sift(_answers(sample, slots))
    return num_splits <= _MOST_DIVISIONS_PER_VOTE * len(sample) * trees.size


def sum_bitset_votes(
    tree_batches: Sequence[PackedTrees], codes: np.ndarray, slots: FeatureSlots
) -> np.ndarray:
    """Sum `BitsetScorer.votes` over all tree batches, evaluating each split test only once per row."""
    votes = np.zeros(len(codes), np.uint32)
    starts = range(0, len(codes), _ROWS_AT_ONCE)
    max_cached = max(
        1, 8 * _ANSWER_BYTES // (_ROWS_AT_ONCE * (1 + int(slots.top.sum())))
    )
    for first in range(0, len(starts), max_cached):
        cache = {
            start: _answers(codes[start:][:_ROWS_AT_ONCE], slots)
            for start in starts[first : first + max_cached]
        }
        for trees in tree_batches:
            scorer = BitsetScorer.of(trees, slots)
            for start, test_masks in cache.items():
                votes[start:][:_ROWS_AT_ONCE] += scorer.sift(test_masks)[0][
                    : len(codes) - start
                ]
    return votes


class BitsetScorer(NamedTuple):
    """Tree nodes packed into integer `steps`, whose tree and bitset fields are set during traversal.

    An internal node stores its left child and test ID, a 1-based index over the thresholds of all `slots`. A leaf
    stores its negated quantized vote instead of a test ID. Test 0 sends all rows left, so `roots` are entry steps.
    """

    roots: np.ndarray
    steps: np.ndarray
    slots: FeatureSlots

    @classmethod
    def of(cls, trees: PackedTrees, slots: FeatureSlots) -> BitsetScorer:
        """Build a scorer from packed trees, quantizing their leaf probabilities."""
        slot, threshold, left, positive_rate = trees.nodes
        internal = (positive_rate < 0).nonzero()[0]
        first_tests = pick(
            slots.top.cumsum(dtype=int) - slots.top + 1, trees.used_slots
        )
        children = pick(left, internal)
        steps = (
            np.rint(positive_rate * np.float64(-POINTS)).astype(np.int64) << _TEST_AT
        )
        steps[internal] = (
            (pick(first_tests, pick(slot, internal)) + pick(threshold, internal))
            << _TEST_AT
        ) + children
        is_root = np.ones(len(steps), bool)
        is_root[children] = is_root[children + 1] = False
        return cls(is_root.nonzero()[0], steps, slots)

    def votes(self, codes: np.ndarray) -> np.ndarray:
        """Return the sum of quantized leaf votes for each row. `codes` must not be empty."""
        batches = (
            codes[start:][:_ROWS_AT_ONCE]
            for start in range(0, len(codes), _ROWS_AT_ONCE)
        )
        return np.concatenate(
            [
                self.sift(_answers(batch, self.slots))[0][: len(batch)]
                for batch in batches
            ]
        )

    def sift(self, answers: np.ndarray) -> tuple[np.ndarray, int]:
        """Score one batch from its test bitmasks (`answers`); return the votes and the number of bitset splits."""
        votes = np.zeros(answers.shape[1] * _ROWS_PER_SET, np.uint32)
        num_splits = 0
        for first in range(0, len(self.roots), _TREES_AT_ONCE):
            vote_masks, count = self._descend(
                self.roots[first:][:_TREES_AT_ONCE], answers
            )
            votes += _sum_vote_bits(vote_masks)
            num_splits += count
        return votes, num_splits

    def _descend(
        self, roots: np.ndarray, answers: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Traverse the trees; return row bitmasks indexed by [-vote, bitset, tree] and the number of bitset splits."""
        num_tests, num_sets, num_words = answers.shape
        if num_sets < _SETS_AT_ONCE:
            answers = np.concatenate(
                [
                    answers,
                    np.zeros(
                        (num_tests, _SETS_AT_ONCE - num_sets, num_words), np.uint64
                    ),
                ],
                axis=1,
            )
        answers = answers.reshape(-1, num_words)
        vote_masks = np.zeros(
            (POINTS + 1, _SETS_AT_ONCE, _TREES_AT_ONCE, num_words), np.uint64
        )

        # Pending splits go on a stack. Popping small batches keeps the working set in the CPU cache.
        stack = (
            (roots + (np.arange(len(roots)) << _TREE_AT))[:, None]
            + (np.arange(num_sets) << _SET_AT)
        ).ravel()
        row_masks, stack_size, num_splits = (
            np.full((len(stack), num_words), ~np.uint64(0)),
            len(stack),
            0,
        )
        while stack_size:
            start = max(0, stack_size - _DIVISIONS_AT_ONCE)
            step = stack[start:stack_size]
            parent_masks = row_masks[start:stack_size]
            num_splits += len(step)
            left, right = child_masks = np.empty((2, *parent_masks.shape), np.uint64)
            answers.take(step >> _SET_AT, axis=0, out=right, mode="wrap")
            right &= parent_masks
            np.bitwise_xor(parent_masks, right, out=left)
            child_masks = child_masks.reshape(-1, num_words)
            has_rows = child_masks.astype(bool).view(np.uint64).astype(bool).ravel()

            child = step & (2**_TREE_AT - 1)
            tree_set_bits = step & (2**_TEST_AT - 2**_TREE_AT)
            step = np.concatenate(
                [
                    pick(self.steps, child) | tree_set_bits,
                    pick(self.steps, child + 1) | tree_set_bits,
                ]
            )
            leaves = (has_rows & (step < 0)).nonzero()[0]
            _add_leaf_members(
                vote_masks,
                pick(step, leaves) >> _TREE_AT,
                child_masks.take(leaves, axis=0, mode="wrap"),
            )

            active = (has_rows & (step >= 2**_TEST_AT)).nonzero()[0]
            if (stack_size := start + len(active)) > len(stack):
                stack, row_masks = (
                    _extend_array(array[:start], 8 * _DIVISIONS_AT_ONCE)
                    for array in (stack, row_masks)
                )
            step.take(active, out=stack[start:stack_size], mode="wrap")
            child_masks.take(
                active, axis=0, out=row_masks[start:stack_size], mode="wrap"
            )
        return vote_masks[:, :num_sets], num_splits


def _answers(codes: np.ndarray, slots: FeatureSlots) -> np.ndarray:
    """Return a bitmask of the rows that go right, per test and block. The last block is padded with the last row."""
    columns = np.empty(
        (codes.shape[1], len(codes) + -len(codes) % _ROWS_PER_SET), codes.dtype
    )
    columns[:, : len(codes)], columns[:, len(codes) :] = codes.T, codes[-1:].T
    test_masks = [np.zeros((1, columns.shape[1] // 8), np.uint8)]
    for column, low, top in zip(*slots):
        test_masks.append(
            np.packbits(
                columns[column] - low > np.arange(top, dtype=codes.dtype)[:, None],
                axis=1,
            )
        )
    return (
        np.concatenate(test_masks)
        .view(np.uint64)
        .reshape(-1, columns.shape[1] // _ROWS_PER_SET, _WORDS_PER_SET)
    )


def _extend_array(values: np.ndarray, extra_rows: int) -> np.ndarray:
    """Return a copy with `extra_rows` uninitialized rows appended."""
    extended = np.empty((len(values) + extra_rows, *values.shape[1:]), values.dtype)
    extended[: len(values)] = values
    return extended


def _add_leaf_members(
    vote_masks: np.ndarray, indices: np.ndarray, leaf_masks: np.ndarray
) -> None:
    """Merge leaf bitmasks into `vote_masks` at `indices`. A tree's leaves are disjoint, so addition never carries."""
    word_indices = leaf_masks.astype(bool).ravel().nonzero()[0]
    offsets = (indices - np.arange(len(indices))) << 3
    np.add.at(
        vote_masks.ravel(),
        pick(offsets, word_indices >> 3) + word_indices,
        pick(leaf_masks, word_indices),
    )


def _sum_vote_bits(vote_masks: np.ndarray) -> np.ndarray:
    """Sum each row's quantized votes across trees, one bit plane at a time. Overwrites `vote_masks`."""
    votes = np.zeros((vote_masks.shape[1], _ROWS_PER_SET), np.uint16)
    for bit in reversed(range(_POINT_BITS)):
        high = vote_masks[1 : 2**bit + 1]
        low = vote_masks[2**bit + 1 : 2 ** (bit + 1)]
        flags = np.unpackbits(np.bitwise_or.reduce(high).view(np.uint8).ravel())
        votes += flags.reshape(len(votes), -1, _ROWS_PER_SET).sum(
            axis=1, dtype=np.uint8
        ) * np.uint16(2**bit)
        high[:-1] |= low
    return votes.ravel()
