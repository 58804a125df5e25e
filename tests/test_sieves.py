"""Bitset scoring of similar rows matches row-by-row predictions with less computation."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from leadlens.forest import deep, sieves
from leadlens.forest.deep import BinnedExamples, BinnedRows, DeepForest
from leadlens.forest.examples import TrainingSet
from leadlens.forest.panels import PackedTrees
from leadlens.forest.settings import ForestSettings
from leadlens.forest.sieves import POINTS, BitsetScorer, should_use_bitsets, likeness
from leadlens.forest.trees import FeatureSlots, Trees, grow_trees
from tests.customers import ROLES, SCHEMA, make_customers
from tests.support import create_df, collect_sorted_tuples


def make_single_leaf_tree(probability):
    return Trees(*np.zeros((3, 1), "i4"), np.array([probability], "f4"))


@pytest.mark.parametrize("edges, categories", [(9, 4), (255, 255), (300, 700)])
@pytest.mark.parametrize("max_depth", [1, None])
def test_bitset_scorer_matches_sum_of_rounded_tree_votes(edges, categories, max_depth):
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([edges, 1], [1, categories])
    codes = rng.integers(
        [0, 0, -1, -1], [edges + 1, 2, 1, categories], (20_003, 4)
    ).astype(slots.low.dtype)
    labels = rng.integers(2, size=500)
    settings = ForestSettings(max_depth=max_depth)
    bootstrap_weights = [
        rng.poisson(1, (3, 500)),
        np.zeros((1, 500), int),
        rng.poisson(1, (1, 500)),
    ]
    tree_batches = [
        grow_trees(codes[:500], labels, weights, slots, settings, 2.5, rng)
        for weights in bootstrap_weights
    ] + [make_single_leaf_tree(0), make_single_leaf_tree(1)]
    rounded_batches = [
        trees._replace(share=np.rint(trees.share.astype(float) * POINTS))
        for trees in tree_batches
    ]
    for rows in (codes[:1], codes, codes[likeness(codes, slots).argsort()]):
        expected = sum(trees.votes(rows, slots) for trees in rounded_batches)
        assert np.array_equal(
            BitsetScorer.of(PackedTrees.of(tree_batches), slots).votes(rows), expected
        )


def test_few_distinct_sorted_rows_need_per_row_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([63, 63, 1], [5])
    codes = rng.permutation(
        np.indices((64, 64, 2, 5), np.uint8).reshape(4, -1).T
    ).copy()
    labels = (rng.random(1000) < codes[:1000, 0] / 90).astype(np.int8)
    tree_batches = [
        grow_trees(codes[:1000], labels, weights, slots, ForestSettings(), 2.5, rng)
        for weights in rng.poisson(1, (3, 9, 1000))
    ]
    codes = codes[np.lexsort(codes.T)]
    expected_positives = np.sum(
        sum(trees.votes(codes, slots) for trees in tree_batches) / 27 > 0.5
    )
    traversed_row_counts = []
    original_votes = PackedTrees.votes

    def votes_spy(self, rows, slots):
        traversed_row_counts.append(len(rows))
        return original_votes(self, rows, slots)

    monkeypatch.setattr(PackedTrees, "votes", votes_spy)
    fake_broadcasts = [
        SimpleNamespace(value=tuple(PackedTrees.of([trees]))) for trees in tree_batches
    ]
    block = pa.record_batch(
        {"group_nos": [bytes(len(codes))], "codes": [codes.tobytes()]}
    )
    (counts,) = deep._count_predictions_task(fake_broadcasts, 27, slots, [block])
    assert counts.to_pylist() == [
        {"group_no": 0, "row_count": len(codes), "predicted": expected_positives}
    ]
    assert sum(traversed_row_counts) < len(codes) / 50


@pytest.mark.parametrize(
    "shares, buys",
    [
        ((0.5, 0.5), False),
        ((0.5001, 0.5), True),
        ((0.4019, 0.5995), True),
        ((0.4999, 0.4999, 0.5003), True),
    ]
    + [
        ((1, 0), False),
        ((0, 0, 1, 1), False),
        ((0, 0.001, 1, 1), True),
        ((0, 0, 0, 1), False),
        ((1, 1, 1, 0), True),
    ],
)
def test_rounding_does_not_change_predictions(shares, buys):
    packed_batches = [
        PackedTrees.of([make_single_leaf_tree(probability)]) for probability in shares
    ]
    codes = np.zeros((20_000, 1), np.uint8)
    slots = FeatureSlots.of([1], [])
    assert should_use_bitsets(packed_batches[0], codes, slots)
    assert set(
        deep._predict_with_bitsets(packed_batches, len(shares), codes, slots)
    ) == {buys}


def test_bitsets_are_not_used_when_adjacent_rows_are_dissimilar():
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([63] * 30, [])
    codes = rng.integers(64, size=(20_000, 30), dtype=np.uint8)
    labels = rng.integers(2, size=20_000)
    packed_trees = PackedTrees.of(
        [
            grow_trees(
                codes,
                labels,
                rng.poisson(1, (1, 20_000)),
                slots,
                ForestSettings(),
                1,
                rng,
            )
        ]
    )
    sort_keys = likeness(codes, slots)
    assert sort_keys.min() >= 0 and not should_use_bitsets(
        packed_trees, codes[sort_keys.argsort()], slots
    )


def test_binned_rows_are_globally_sorted_without_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(deep, "_MOST_ROWS_PER_TASK", 25_000)
    training = TrainingSet.of(create_df(spark, SCHEMA, make_customers(2000)), ROLES)
    encoded_df = training.encoder.encode(
        training.rows.selectExpr("*", "explode(sequence(1, IF(id = 0, 60020, 20)))")
    )
    binned_examples = BinnedExamples.of(training.examples(900, seed=1), 64, 60)
    forest = DeepForest.from_binned(binned_examples, ForestSettings(60))
    binned_rows = BinnedRows.of(encoded_df, "id % 3", binned_examples, 100_000)
    slots = deep._build_slots(forest.encoder, forest.edges)
    partitions = binned_rows.blocks.rdd.map(lambda block: block.codes).glom().collect()
    sort_keys = [
        likeness(np.frombuffer(b"".join(partition), np.uint8).reshape(-1, 4), slots)
        for partition in partitions
    ]
    assert len(sort_keys) == 4 and max(map(len, sort_keys)) < 40_000
    assert (np.diff(np.concatenate(sort_keys)) >= 0).all()
    scored_df = forest.score(encoded_df).selectExpr(
        "id % 3 AS third", "1 AS one", "int(probability > 0.5) AS buys"
    )
    assert collect_sorted_tuples(
        forest.count_predictions(binned_rows)
    ) == collect_sorted_tuples(scored_df.groupBy("third").sum("one", "buys"))
    forest.release()


def test_row_bitsets_are_built_once_for_all_trees_before_early_exit(monkeypatch):
    packed_batches = [PackedTrees.of([make_single_leaf_tree(0)])] * 20
    codes = np.zeros((50_000, 1), np.uint8)
    slots = FeatureSlots.of([1], [])
    encoded_row_counts = []
    original_answers = sieves._answers
    monkeypatch.setattr(
        sieves,
        "_answers",
        lambda rows, slots: encoded_row_counts.append(len(rows))
        or original_answers(rows, slots),
    )
    assert not deep._predict_with_bitsets(packed_batches, 20, codes, slots).any()
    assert len(codes) <= sum(encoded_row_counts) < 1.1 * len(codes)


def test_bitset_vote_sum_is_exact_with_many_trees_and_low_memory_limit(monkeypatch):
    monkeypatch.setattr(sieves, "_ANSWER_BYTES", 1)
    monkeypatch.setattr(sieves, "_DIVISIONS_AT_ONCE", 64)
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([20, 3], [6])
    codes = rng.integers([21, 4, 6], size=(33_000, 3), dtype=np.uint8)
    labels = rng.integers(2, size=400)
    settings = ForestSettings(min_samples_leaf=5)
    tree_batches = [
        grow_trees(
            codes[:400],
            labels,
            rng.poisson(1, (num_trees, 400)),
            slots,
            settings,
            2.5,
            rng,
        )
        for num_trees in (70, 1)
    ]
    expected = sum(
        trees._replace(share=np.rint(trees.share.astype(float) * POINTS)).votes(
            codes, slots
        )
        for trees in tree_batches
    )
    assert np.array_equal(
        sieves.sum_bitset_votes(
            [PackedTrees.of([trees]) for trees in tree_batches], codes, slots
        ),
        expected,
    )


@pytest.mark.parametrize("buyers", [0, 3, 10])
def test_coarse_features_handle_single_class_constant_features_unseen_codes_and_many_columns(
    buyers,
):
    slots = FeatureSlots.of([1], [2] * 80)
    counts = [(0, 0, 20, 2 * buyers)] + [
        (column, code, 10, buyers) for column in range(1, 81) for code in (0, 1)
    ]
    with np.errstate(all="raise"):
        ranked_features = sieves.rank_coarse_features(np.array(counts), slots)
    assert [feature.column for feature in ranked_features] == [*range(1, 81), 0]
    zeros_key, ones_key, unseen_key = likeness(
        np.array([[0], [1], [255]], np.uint8).repeat(81, axis=1), slots, ranked_features
    )
    assert 0 == zeros_key < ones_key == unseen_key
