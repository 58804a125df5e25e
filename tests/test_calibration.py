"""Tests for isotonic calibration against hand-computed cases and the max-min formula. All scores are synthetic."""

import math
import random
from bisect import bisect_right

import numpy as np
import pytest

from leadlens.operators.calibration import apply_mappings, fit_mappings
from leadlens.plans.evaluation import recalibrate_scores
from leadlens.sources.tables import load_table, read_table
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "score_id bigint, run_id bigint, prod_taken int, probability double"


def brute_force_isotonic_regression(rows):
    """Compute the isotonic fit at each point i as the max over start <= i of the min over end >= i of the mean label."""
    valid_rows = [row for row in rows if row[3] is not None and 0 <= row[3] <= 1]
    expected = dict.fromkeys(row[0] for row in valid_rows)
    for run_id in {row[1] for row in valid_rows if row[2] in (0, 1)}:
        labels, scores = zip(
            *(row[2:] for row in valid_rows if row[1] == run_id and row[2] in (0, 1))
        )
        points, inverse = np.unique(scores, return_inverse=True)
        cum_counts, cum_positives = (
            np.r_[0, np.bincount(inverse, weights).cumsum()]
            for weights in (None, labels)
        )
        fitted = [
            max(
                (
                    (cum_positives[i + 1 :] - cum_positives[start])
                    / (cum_counts[i + 1 :] - cum_counts[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(points))
        ]
        expected |= {
            row[0]: fitted[max(bisect_right(points, row[3]) - 1, 0)]
            for row in valid_rows
            if row[1] == run_id
        }
    return expected


def collect_calibrated_scores(df):
    rows = df.select("score_id", "calibrated_probability").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_pools_adjacent_violators_and_maps_unlabeled_scores_to_lower_step(spark):
    labeled = [(1, 1, 0, 0.2), (2, 1, 1, 0.4), (3, 1, 0, 0.6), (4, 1, 1, 0.8)]
    unlabeled = [
        (5, 1, None, -0.0),
        (6, 1, None, 0.39),
        (7, 1, 2, 0.79),
        (8, 1, None, 1.0),
        (9, 2, None, 0.5),
    ]
    invalid = [(10, 1, 1, None), (11, 1, 1, math.nan), (12, 1, 1, -1.0)]
    scores = create_df(spark, SCHEMA, labeled + unlabeled + invalid)
    mappings = fit_mappings(scores)
    assert collect_sorted_tuples(mappings) == [
        (1, 0.2, 0.2, 1, 0, 0.0),
        (1, 0.8, 0.8, 1, 1, 1.0),
        (1, 0.4, 0.6, 2, 1, 0.5),
    ]
    assert collect_calibrated_scores(apply_mappings(scores, mappings)) == dict(
        enumerate([0, 0.5, 0.5, 1, 0, 0, 0.5, 1, None], 1)
    )


def test_pooling_across_tasks_and_batches_is_exact(spark, settings_override):
    settings_override(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng, rows = random.Random(0), []
    for score_id in range(900):
        run_id, p = score_id % 4, rng.random()
        score, positive_rate = [
            (p, p),
            (round(p, 1), p * p),
            (p, 1 - p),
            (0.5 + p * 1e-12, p),
        ][run_id]
        rows.append(
            (
                score_id,
                run_id,
                rng.choice([int(rng.random() < positive_rate)] * 5 + [None]),
                score,
            )
        )
    scores = create_df(spark, SCHEMA, rows)
    assert collect_calibrated_scores(
        apply_mappings(scores, fit_mappings(scores))
    ) == pytest.approx(brute_force_isotonic_regression(rows))


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_query_and_saved_mappings_match_brute_force(request, spark, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    scores = load_table(spark, data_dir, "holdout_scores").drop("customer_id")
    expected = pytest.approx(brute_force_isotonic_regression(scores.collect()))
    assert (
        collect_calibrated_scores(recalibrate_scores(spark, data_dir, str(tmp_path)))
        == expected
    )
    assert (
        collect_calibrated_scores(
            apply_mappings(scores, read_table(spark, str(tmp_path)))
        )
        == expected
    )
