"""Random forests: splits checked against brute force, bounded sampling, and invariance to partitioning."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from leadlens.forest import deep
from leadlens.forest.deep import BinnedExamples, BinnedRows, DeepForest
from leadlens.forest.examples import TrainingSet
from leadlens.forest.panels import PackedTrees
from leadlens.forest.settings import (
    PRODUCTION,
    SEARCH_SPACE,
    ForestSettings,
    sample_candidates,
)
from leadlens.forest.trees import FeatureSlots, Trees, _histogram, grow_trees
from leadlens.models.purchase_model import PurchaseModel
from tests.customers import ROLES, SCHEMA, make_customers
from tests.support import create_df, get_physical_plan, collect_sorted_tuples

SETTINGS = ForestSettings(n_estimators=6, min_samples_split=5, min_samples_leaf=2)


@pytest.fixture(scope="module")
def training(spark):
    rows = make_customers(6000)
    return TrainingSet.of(
        create_df(spark, SCHEMA, rows + rows[:40] + [rows[0]] * 3000), ROLES
    )


def weighted_gini_impurity(labels, weights):
    positive_rate = weights[labels == 1].sum() / weights.sum()
    return weights.sum() * positive_rate * (1 - positive_rate)


@pytest.mark.parametrize("tries", [6, 2])
@pytest.mark.parametrize(
    "max_depth, min_split, min_leaf",
    [(None, 2, 1), (4, 2, 1), (None, 10, 2), (None, 2, 4)],
)
def test_node_splits_match_brute_force(
    monkeypatch, max_depth, min_split, min_leaf, tries
):
    monkeypatch.setattr(ForestSettings, "slots_per_split", lambda self, width: tries)
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([9, 2], [4])
    codes = rng.integers(0, [10, 3, 4], (300, 3)).astype(np.uint8)
    labels = (rng.random(300) < codes[:, 0] / 12).astype(np.int8)
    bootstrap_counts = rng.poisson(1, (3, 300))
    trees = grow_trees(
        codes,
        labels,
        bootstrap_counts,
        slots,
        ForestSettings(3, max_depth, min_split, min_leaf),
        2.5,
        rng,
    )
    splits = [codes[:, c] <= edge for c in (0, 1) for edge in range(10)] + [
        codes[:, 2] == v for v in range(4)
    ]
    expected = np.zeros(300)

    def check_subtree(node, counts, node_mask, depth):
        in_bag = node_mask & (counts > 0)
        weights = counts * np.where(labels == 1, 2.5, 1)

        def split_impurity(left_mask):
            return sum(
                weighted_gini_impurity(labels[side], weights[side])
                for side in (in_bag & left_mask, in_bag & ~left_mask)
            )

        valid_splits = [
            mask
            for mask in splits
            if min((in_bag & mask).sum(), (in_bag & ~mask).sum()) >= min_leaf
        ]
        can_split = (
            len(set(labels[in_bag])) == 2
            and in_bag.sum() >= min_split
            and depth != max_depth
        )
        assert bool(trees.left[node]) == bool(can_split and valid_splits)
        if not trees.left[node]:
            expected[node_mask] += (
                weights[in_bag & (labels == 1)].sum() / weights[in_bag].sum()
            )
            return
        slot = trees.slot[node]
        column = codes[:, slots.column[slot]]
        low = slots.low[slot]
        left_mask = (column >= low) & (column <= low + trees.cut[node])
        assert tries < 6 or split_impurity(left_mask) == pytest.approx(
            min(map(split_impurity, valid_splits))
        )
        check_subtree(trees.left[node], counts, node_mask & left_mask, depth + 1)
        check_subtree(trees.left[node] + 1, counts, node_mask & ~left_mask, depth + 1)

    for root, counts in enumerate(bootstrap_counts):
        check_subtree(root, counts, np.ones(300, bool), 0)
    assert trees.votes(codes, slots) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "min_leaf, max_features", [(1, "sqrt"), (2, "sqrt"), (2, "log2")]
)
def test_skipping_rare_categories_does_not_change_trees(
    monkeypatch, min_leaf, max_features
):
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([9, 1], [1, 4, 9000])
    codes = rng.integers([0, 0, -1, -1, -1], [10, 2, 1, 4, 9000], (300, 5)).astype(
        slots.low.dtype
    )
    labels = (rng.random(300) < codes[:, 0] / 12).astype(np.int8)
    bootstrap_counts = rng.poisson(1, (3, 300))
    settings = ForestSettings(3, min_samples_leaf=min_leaf, max_features=max_features)
    cell_counts = []

    def histogram_spy(codes, sizes, offset, tally, slots, candidate_slots):
        cell_counts[-1] += len(tally) * len(candidate_slots)
        return _histogram(codes, sizes, offset, tally, slots, candidate_slots)

    def fit_trees():
        cell_counts.append(0)
        return [
            array.tolist()
            for array in grow_trees(
                codes,
                labels,
                bootstrap_counts,
                slots,
                settings,
                2.5,
                np.random.default_rng(1),
            )
        ]

    monkeypatch.setattr("leadlens.forest.trees._histogram", histogram_spy)
    trees = fit_trees()
    monkeypatch.setattr(
        "leadlens.forest.trees._WIDE_SLOTS_PER_FEATURE", np.inf, raising=False
    )
    assert trees == fit_trees() and len(trees[0]) > 100
    assert cell_counts[0] < cell_counts[1] / 10


@pytest.mark.parametrize("edges, categories", [(9, 4), (255, 255), (300, 70_000)])
@pytest.mark.parametrize("max_depth", [1, None])
def test_packed_tree_votes_match_unpacked_trees(edges, categories, max_depth):
    rng = np.random.default_rng(0)
    slots = FeatureSlots.of([edges, 1], [1, categories])
    codes = rng.integers(
        [0, 0, -1, -1], [edges + 1, 2, 1, categories], (20_003, 4)
    ).astype(slots.low.dtype)
    labels = rng.integers(2, size=500)
    settings = ForestSettings(max_depth=max_depth)
    bootstrap_counts = [
        rng.poisson(1, (3, 500)),
        np.zeros((1, 500), int),
        rng.poisson(1, (1, 500)),
    ]
    tree_batches = [
        grow_trees(codes[:500], labels, counts, slots, settings, 2.5, rng)
        for counts in bootstrap_counts
    ]
    for rows in (codes[:1], codes):
        assert np.array_equal(
            PackedTrees.of(tree_batches).votes(rows, slots),
            sum(trees.votes(rows, slots) for trees in tree_batches),
        )


@pytest.mark.parametrize(
    "votes, buys, unasked",
    [
        ("000000", False, 3),
        ("111100", True, 2),
        ("111000", False, 0),
        ("001111", True, 0),
    ],
)
def test_voting_stops_early_only_when_remaining_trees_cannot_change_prediction(
    votes, buys, unasked
):
    packed_trees = (
        PackedTrees.of([Trees(*np.zeros((3, 1), "i4"), np.array([vote], "f4"))])
        for vote in map(int, votes)
    )
    assert deep._predict(
        packed_trees, 6, np.zeros((1, 1), np.uint8), FeatureSlots.of([1], [])
    ).tolist() == [buys]
    assert len(list(packed_trees)) == unasked


def test_blockwise_prediction_counts_match_row_level_scoring(
    training, monkeypatch, settings_override
):
    monkeypatch.setattr(deep, "_BYTES_PER_BLOCK", 1000)
    settings_override({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    binned = BinnedExamples.of(training.examples(900, seed=1), 64, 120)
    encoded_df = training.encoder.encode(training.rows)
    forest = DeepForest.from_binned(binned, ForestSettings(120))
    rows = BinnedRows.of(encoded_df, "id % 3", binned, 9040)
    scored_df = forest.score(encoded_df).selectExpr(
        "id % 3 AS third", "1 AS one", "int(probability > 0.5) AS buys"
    )
    assert collect_sorted_tuples(
        forest.count_predictions(rows)
    ) == collect_sorted_tuples(scored_df.groupBy("third").sum("one", "buys"))
    assert 20 < rows.blocks.count() < 100
    forest.release()
    assert not forest.trees.is_cached


def test_loaded_forest_packed_scores_match_unpacked_tree_votes(
    spark, training, tmp_path
):
    DeepForest.fit(training.examples(900, seed=1), ForestSettings(60)).save(
        str(tmp_path)
    )
    forest = DeepForest.load(spark, str(tmp_path), training.encoder)
    scored_batch = (
        forest.score(training.encoder.encode(training.rows))
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    slots = deep._build_slots(forest.encoder, forest.edges)
    codes = deep._build_code_matrix(
        scored_batch["_numbers"], scored_batch["_categories"], forest.edges, slots
    )
    votes = sum(trees.votes(codes, slots) for trees in deep._unpack_trees(forest.nodes))
    assert np.array_equal(scored_batch["probability"], votes / 60)
    assert "_shared_nodes" not in vars(forest)


def test_bootstrap_counts_are_poisson_even_with_duplicate_rows(training):
    binned = BinnedExamples.of(training.examples(10_000, seed=1), max_bins=16, trees=30)
    counts = np.stack(binned.rows.toArrow()["draws"].to_numpy())
    assert counts.shape == (9040, 30) and 10 <= max(map(len, binned.edges)) < 16
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), rel=0.02
    )
    assert counts.sum(axis=0).std() < 2 * np.sqrt(9040)


def test_sample_is_stratified_and_includes_duplicates_proportionally(training):
    examples = training.examples(900, seed=1)
    rows = examples.rows.selectExpr("_label", "string(_numbers)").collect()
    assert len(rows) == examples.count == 900
    assert sum(label for label, _ in rows) == round(
        900 * training.balance.buyers / 9040
    )
    assert 250 < max(Counter(rows).values()) < 350
    assert collect_sorted_tuples(examples.rows.select("_key")) != collect_sorted_tuples(
        training.examples(900, seed=2).rows.select("_key")
    )


def test_model_size_and_binned_row_count_are_bounded(spark, monkeypatch):
    def fit_and_measure(row_count):
        customers_df = create_df(spark, SCHEMA, make_customers(row_count, noise=0.2))
        binned = BinnedExamples.of(
            TrainingSet.of(customers_df, ROLES).examples(500, seed=1),
            64,
            SETTINGS.n_estimators,
        )
        return binned, DeepForest.from_binned(binned, SETTINGS).nodes.nbytes

    (small, small_bytes), (large, large_bytes) = fit_and_measure(1000), fit_and_measure(
        20_000
    )
    assert small.rows.count() == large.rows.count() == 500
    assert large_bytes == pytest.approx(small_bytes, rel=0.25)
    monkeypatch.setattr(deep, "MAX_MODEL_BYTES", large_bytes)
    with pytest.raises(ValueError, match="lower its max_rows"):
        DeepForest.from_binned(large, SETTINGS)


@pytest.mark.parametrize(
    "settings", [SETTINGS, ForestSettings(6, 5, learner="mllib", max_rows=7000)]
)
def test_forest_is_invariant_to_partitioning_and_scores_without_shuffle(
    spark, training, settings, monkeypatch, settings_override
):
    holdout_df = create_df(
        spark, SCHEMA, [*make_customers(200, seed=1), {"id": -1, "product": "New"}]
    )
    model = PurchaseModel.fit(training, settings)
    expected_df = model.score(holdout_df).select("id", "probability")
    assert "Exchange" not in get_physical_plan(expected_df)
    assert model.score(holdout_df.filter("id < -1")).count() == 0

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    settings_override({"spark.sql.shuffle.partitions": "3"})
    repartitioned = replace(
        training, rows=training.rows.repartition(5).sortWithinPartitions("income")
    )
    assert collect_sorted_tuples(
        PurchaseModel.fit(repartitioned, settings)
        .score(holdout_df)
        .select("id", "probability")
    ) == collect_sorted_tuples(expected_df)


def test_candidates_are_distinct_deterministic_and_within_search_space():
    candidates = sample_candidates()
    assert len(set(candidates)) == 12
    assert candidates == sample_candidates() != sample_candidates(seed=1)
    assert all(
        getattr(c, name) in values
        for c in candidates
        for name, values in SEARCH_SPACE.items()
    )
    assert PRODUCTION in candidates


def test_slots_per_split_rounds_down():
    assert ForestSettings(max_features="sqrt").slots_per_split(33) == 5
    assert ForestSettings(max_features="log2").slots_per_split(63) == 5
    assert ForestSettings(max_features="log2").slots_per_split(1) == 1


@pytest.mark.parametrize(
    "setting", [{"max_depth": 0}, {"min_samples_split": 1}, {"max_features": "all"}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        ForestSettings(**setting)
