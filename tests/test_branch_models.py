"""Tests for training one model per delivery. All customers and CSV errors are synthetic."""

import os

import pytest

from leadlens.forest.settings import ForestSettings
from leadlens.plans.deliveries import train_branch_models

SMALL_FOREST_SETTINGS = ForestSettings(20, min_samples_leaf=2)


def make_mixed_type_row(n):
    return {
        "CustomerID": n,
        "Age": " NA " if n == 7 else 20 + n % 40,
        "age": f"note {n}",
        "ProdTaken": "maybe" if n == 0 else ["0", " 1.0"][n % 3 == 0],
        "Opt.In": ["false", "TRUE"][n % 3 == 0],
        "probability": ["true", "false", ""][n % 7 % 3],
        "Campaign": "other" if n == 0 else "coast",
    }


def test_edge_case_deliveries_train_a_model_or_return_null_metrics(spark, awkward_dir):
    rows = train_branch_models(spark, awkward_dir).collect()
    assert {row.trained for row in rows} == {True, False}
    for row in rows:
        if row.trained:
            assert (
                row.testing_rows == (row.training_rows + row.testing_rows + 4) // 5
                and 0 <= row.f1_score <= 1
            )
        else:
            assert set(row[2:]) == {None}
