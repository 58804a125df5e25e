"""Reports on small synthetic datasets, checked against hand-calculated values."""

from datetime import date, datetime
from math import log, sqrt

import pytest
from pytest import approx

from leadlens.operators import evaluation, imputation, monitoring, run_history
from leadlens.operators.encoding import FeatureRoles
from leadlens.sources.tables import SCHEMAS
from tests.support import create_df

JANUARY = datetime(2025, 1, 15)
FEBRUARY = datetime(2025, 2, 15)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def scores(spark):
    """Return holdout scores of 0.9 and 0.4 for buyers, and 0.6 and 0.1 for non-buyers."""
    labelled_scores = [(1, 0.9), (0, 0.6), (1, 0.4), (0, 0.1)]
    return create_df(
        spark,
        SCHEMAS["holdout_scores"],
        [(n, 1, n, *pair) for n, pair in enumerate(labelled_scores)],
    )


def test_roc_curve(scores):
    assert collect_sorted_rows(evaluation.roc_curve(scores)) == [
        (0.1, 2, 2, 1.0, 1.0, 1 / 2),
        (0.4, 2, 1, 1.0, 0.5, 2 / 3),
        (0.6, 1, 1, 0.5, 0.5, 1 / 2),
        (0.9, 1, 0, 0.5, 0, 1),
    ]


def test_best_f1_threshold(scores):
    assert collect_sorted_rows(evaluation.best_f1_threshold(scores)) == [
        (0.4, 3, 2 / 3, 1.0, 0.8, 0.5)
    ]


def test_campaign_gains(spark):
    rows = [(n, 1, n, int(n in (0, 1, 2, 19)), 1 - n / 32) for n in range(20)]
    gains = collect_sorted_rows(
        evaluation.campaign_gains(
            create_df(spark, SCHEMAS["holdout_scores"], rows), ["run_id"], "score_id"
        )
    )
    assert gains[:2] == [
        (1, 1, 2, 2, 31 / 32, 0.5, 5),
        (1, 2, 2, 1, 29 / 32, 0.75, 2.5),
    ]
    assert gains[2] == (1, 3, 2, 0, 27 / 32, 0.75, 0)
    assert gains[-1] == (1, 10, 2, 1, 13 / 32, 1.0, 2.5)


def test_score_calibration(spark):
    scores_df = create_df(
        spark, "prod_taken int, probability double", [(1, 1.0), (0, 0.9), (0, 0.25)]
    )
    bins = collect_sorted_rows(evaluation.score_calibration(scores_df))
    assert bins == [(2, 1, 0, 0.25, 0, 0.0625), approx((9, 2, 1, 0.95, 0.5, 0.405))]


def test_metrics_by_segment(spark, scores):
    customers_df = create_df(
        spark,
        "customer_id bigint, gender string",
        enumerate(["Male", "Female", "Female", "Male"]),
    )
    assert collect_sorted_rows(
        run_history.metrics_by_segment(scores, customers_df, ["gender"])
    ) == [
        (1, "gender", "Female", 2, 1, 0, 0, 0, 0),
        (1, "gender", "Male", 2, 1, 1, 1, 1, 1),
    ]


def test_compare_runs(spark, scores):
    later_scores = [
        (10, 0, 1, 0, 0.9),
        (11, 0, 1, 0, 0.2),
        (12, 0, 2, 1, 0.7),
        (13, 0, 3, 0, 0.6),
        (14, 0, 99, 1, 0.9),
    ]
    runs_df = create_df(spark, SCHEMAS["model_runs"], [(1, JANUARY), (0, FEBRUARY)])
    comparison_df = run_history.compare_runs(
        runs_df, scores.union(create_df(spark, SCHEMAS["holdout_scores"], later_scores))
    )
    assert collect_sorted_rows(comparison_df) == [
        approx((0, 1, 3, 2, 1, 2, 1, (0.4 + 0.3 + 0.5) / 3))
    ]


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (1, 7, JANUARY, "Basic"),
        (2, 7, JANUARY, "King"),
        (3, 7, FEBRUARY, "Basic"),
        (3, 7, FEBRUARY, "Basic"),
    ]
    rows += [
        (4, 8, FEBRUARY, "Basic"),
        (5, 9, FEBRUARY, "Basic"),
        (6, None, FEBRUARY, "New"),
    ]
    return create_df(
        spark,
        "request_id int, customer_id int, received_at timestamp_ntz, product_pitched string",
        rows,
    )


@pytest.fixture(scope="module")
def train(spark):
    return create_df(
        spark, "product_pitched string, request_id int", [("Basic", 0), ("King", 0)]
    )


def test_unseen_categories(train, requests):
    unseen_df = monitoring.unseen_categories(train, requests, ["product_pitched"])
    assert collect_sorted_rows(unseen_df) == [
        ("product_pitched", "New", 1, 0, date(2025, 2, 15), date(2025, 2, 15))
    ]


def test_feature_drift(train, requests):
    dfs_with_age = (df.selectExpr("*", "30 AS age") for df in (train, requests))
    drift_df = monitoring.feature_drift(
        *dfs_with_age, FeatureRoles(("age",), ("product_pitched",))
    )
    expected_psi = sum(
        (current - baseline) * log(current / baseline)
        for current, baseline in [(0.75, 0.5), (0.0001, 0.5), (0.25, 0.0001)]
    )
    expected = [(2, 0), (2, 0), (4, 0), (4, expected_psi)]
    assert [row[2:] for row in collect_sorted_rows(drift_df)] == [
        approx(row, abs=1e-9) for row in expected
    ]


def test_request_conversion(spark, requests):
    prospects_df = create_df(
        spark,
        "customer_id int, row_no int, prod_taken int",
        [(7, 1, 0), (7, 2, 1), (7, 3), (8, 4, 0)],
    )
    assert collect_sorted_rows(monitoring.request_conversion(requests, prospects_df))[
        2:
    ] == [("2025-02", "Basic", 3, 3, 2, 1, 0.5), ("2025-02", "New", 1, 0, 0, 0, None)]


def test_fold_feature_stats(spark):
    folds_df = create_df(
        spark,
        "fold_no int, x int, word string",
        [(0, 9, "c"), (1, 1, "b"), (1, 3, "a"), (1, None, None)],
    )
    stats_df = imputation.fold_feature_stats(
        folds_df, FeatureRoles(("x",), ("word",)), 2
    )
    assert collect_sorted_rows(stats_df.filter("fold_no = 0")) == [
        (0, "word", 3, None, None, None, "a", 2),
        (0, "x", 3, 2, 2, approx(sqrt(2 / 3)), None, None),
    ]


@pytest.fixture(scope="module")
def search(spark):
    """Return candidates and fold scores: 1 has a failed fold, 2 ties with 3 after a fold rerun, and 4 scores lower."""
    candidates = [
        (n, 1, n_estimators, None, 2, 1, "sqrt")
        for n, n_estimators in enumerate([100, 100, 200, 200], 1)
    ]
    f1_by_candidate = {
        1: [1.0, None, 1.0],
        2: [0.0, 0.5, 0.75],
        3: [0.5, 0.5, 0.5],
        4: [0.25, 0.25, 0.25],
    }
    fits = [
        (3 * n + fold, n, fold, 1.0, f1, float(n))
        for n, fold_scores in f1_by_candidate.items()
        for fold, f1 in enumerate(fold_scores)
    ]
    fits.append((99, 2, 0, 1.0, 0.25, 2.0))
    return create_df(spark, SCHEMAS["search_candidates"], candidates), create_df(
        spark, SCHEMAS["fold_scores"], fits
    )
