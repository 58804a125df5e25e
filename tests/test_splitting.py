"""Tests for stratified and stable train/test splits, stratified folds and class weights."""

from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from leadlens.operators.ranking import MAX_SINGLE_TASK_ROWS
from leadlens.operators.splitting import (
    stable_split,
    stratified_folds,
    stratified_split,
)
from leadlens.operators.weighting import ClassBalance, balanced_weights
from tests.support import create_df, collect_sorted_tuples


def make_labelled_df(spark, class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return create_df(spark, "id bigint, label int", enumerate(labels))


def compute_train_quotas(class_sizes):
    total = sum(class_sizes)
    train_size = 4 * total // 5
    quotas = [train_size * size // total for size in class_sizes]
    for label in sorted(
        range(len(class_sizes)), key=lambda i: -(train_size * class_sizes[i] % total)
    )[: train_size - sum(quotas)]:
        quotas[label] += 1
    return quotas


def test_train_quotas_match_known_values():
    assert compute_train_quotas([3331, 797]) == [2664, 638]
    assert compute_train_quotas([80, 23]) == [64, 18]


@given(st.lists(st.integers(1, 40), min_size=1, max_size=6))
@example([3331, 797])
@example([1, 1, 1])
def test_split_has_exact_class_sizes(spark, class_sizes):
    rows = stratified_split(
        make_labelled_df(spark, class_sizes), "label", ["id"]
    ).collect()
    assert sorted(row.id for row in rows) == list(range(sum(class_sizes)))
    train_counts = Counter(row.label for row in rows if row.split == "train")
    assert [
        train_counts[label] for label in range(len(class_sizes))
    ] == compute_train_quotas(class_sizes)


def test_split_is_exact_when_class_count_exceeds_single_task_limit(spark):
    class_sizes = [2000, *(1 + label % 3 for label in range(MAX_SINGLE_TASK_ROWS))]
    rows = stratified_split(
        make_labelled_df(spark, class_sizes), "label", ["id"]
    ).collect()
    train_counts = Counter(row.label for row in rows if row.split == "train")
    assert len(rows) == sum(class_sizes) and [
        train_counts[label] for label in range(len(class_sizes))
    ] == compute_train_quotas(class_sizes)


def test_split_depends_on_seed_but_not_on_partitioning_or_row_position(spark):
    df = make_labelled_df(spark, [3000, 1000])
    baseline = collect_sorted_tuples(stratified_split(df, "label", ["id"]))
    assert (
        collect_sorted_tuples(stratified_split(df.repartition(7), "label", ["id"]))
        == baseline
    )
    assert (
        collect_sorted_tuples(stratified_split(df, "label", ["id"], seed=1)) != baseline
    )
    test_counts_by_bucket = Counter(
        row_id // 1000 for row_id, _, split in baseline if split == "test"
    )
    assert all(150 < count < 250 for count in test_counts_by_bucket.values())


def test_stable_split_preserves_assignments_as_data_grows(spark):
    before, after = (
        dict(stable_split(spark.range(size), "id").collect()) for size in (2000, 10_000)
    )
    assert before.items() <= after.items()
    assert Counter(after.values())["test"] == pytest.approx(2000, abs=120)


def test_folds_split_each_class_into_contiguous_blocks(spark):
    df = create_df(spark, "id bigint, label int", enumerate([1, 0, 0, 1, 0, 0, 0]))
    assert [
        row[2] for row in collect_sorted_tuples(stratified_folds(df, "label", "id"))
    ] == [0, 0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize("row_id", ["id", None])
def test_fold_sizes_differ_by_at_most_one_even_with_duplicate_rows(spark, row_id):
    df = make_labelled_df(spark, [2664, 638])
    folds_df = stratified_folds(
        df if row_id else df.selectExpr("id % 2 AS id", "label"), "label", row_id
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(folds_df.groupBy("label", "fold_no").count())
    ] == [888, 888, 888, 213, 213, 212]


def test_weights_balance_classes(spark):
    df = make_labelled_df(spark, [2664, 638])
    weights = [
        weight
        for _, weight in collect_sorted_tuples(
            balanced_weights(df, "label").select("label", "weight").distinct()
        )
    ]
    balance = ClassBalance.of(df, "label")
    assert (
        weights
        == [balance.weight(0), balance.weight(1)]
        == pytest.approx([0.619745, 2.587774], abs=1e-6)
    )
