"""Tests for evaluation metrics against known values and brute-force references."""

import random

import numpy as np
import pytest

from leadlens.operators import evaluation, uncertainty
from tests.support import create_df, pairwise_auc, records, collect_sorted_tuples

COUNTS_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"
SCORES_SCHEMA = "run string, prod_taken int, probability double"


def test_classification_report_matches_known_values(spark):
    report = evaluation.classification_report(
        create_df(spark, COUNTS_SCHEMA, [(104, 20, 55, 647)])
    )
    expected = {
        "0": (0.921652, 0.970015, 0.945215, 667, 0.909201),
        "1": (0.838710, 0.654088, 0.734982, 159, 0.909201),
        "macro avg": (0.880181, 0.812052, 0.840099, 826, 0.909201),
        "weighted avg": (0.905686, 0.909201, 0.904747, 826, 0.909201),
    }
    assert {row[0]: row[1:] for row in report.collect()} == {
        k: pytest.approx(v, abs=1e-6) for k, v in expected.items()
    }


def test_undefined_metrics_are_zero_and_confusion_matrix_keeps_zero_counts(spark):
    counts = create_df(spark, COUNTS_SCHEMA, [(0, 0, 3, 9)])
    assert collect_sorted_tuples(evaluation.add_classification_metrics(counts)) == [
        (0, 0, 3, 9, 0.75, 0.0, 0.0, 0.0)
    ]
    assert [
        row[-1] for row in collect_sorted_tuples(evaluation.confusion_matrix(counts))
    ] == [9, 0, 3, 0]


def test_roc_auc_gives_half_credit_for_tied_scores(spark):
    scores = create_df(
        spark,
        SCORES_SCHEMA,
        [("a", 0, 0.1), ("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.9)],
    )
    assert evaluation.score_metrics(scores).first().roc_auc == 0.875


def test_exact_auc_and_approximate_bounds_are_correct_across_distributions(spark):
    rng = random.Random(0)
    samplers = {
        "spread": lambda label: rng.random() ** (2 - label),
        "cramped": lambda label: 0.5 + rng.random() ** (2 - label) * 1e-12,
        "heaped": lambda label: rng.choice([0.25, rng.random() ** (2 - label)]),
        "tied": lambda label: 0.5,
    }
    rows = [
        (run, int(i % 3 == 0), sampler(int(i % 3 == 0)))
        for run, sampler in samplers.items()
        for i in range(3600)
    ]
    scores = create_df(
        spark, SCORES_SCHEMA, [*rows, ("no buyers", 0, 0.3), ("only buyers", 1, 0.3)]
    )
    exact_auc_by_run = dict(
        evaluation.score_metrics(scores, ["run"]).select("run", "roc_auc").collect()
    )
    for row in uncertainty.approx_roc_auc(scores, ["run"]).collect():
        expected = pairwise_auc(r[1:] for r in rows if r[0] == row.run)
        assert exact_auc_by_run.pop(row.run) == pytest.approx(expected)
        if expected is None:
            assert row.auc_low is row.auc_estimate is row.auc_high is None
        else:
            assert (
                row.auc_low
                <= min(expected, row.auc_estimate)
                <= max(expected, row.auc_estimate)
                <= row.auc_high
            )
            assert row.auc_high - row.auc_low <= 0.003
    assert not exact_auc_by_run


@pytest.mark.parametrize(
    "cells", [(104, 20, 55, 647), (10, 1, 0, 30), (12, 0, 0, 5), (0, 4, 3, 9)]
)
def test_f1_confidence_interval_matches_row_level_bootstrap(spark, cells):
    rows = np.repeat(np.arange(4), cells)
    resamples = np.random.default_rng(1).choice(rows, (10_000, len(rows)))
    tp, fp, fn = ((resamples == cell).sum(axis=1) for cell in range(3))
    low, high = np.quantile(2 * tp / np.maximum(2 * tp + fp + fn, 1), [0.025, 0.975])
    (actual,) = records(
        uncertainty.f1_confidence_interval(create_df(spark, COUNTS_SCHEMA, [cells]))
    )
    assert (actual["f1_low"], actual["f1_high"]) == pytest.approx(
        (low, high), abs=0.08 * (high - low)
    )
