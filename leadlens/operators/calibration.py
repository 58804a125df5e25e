"""Calibrate purchase probabilities, which class weighting inflates, with exact isotonic regression.

A run's calibration mapping is a step function. Each step pools adjacent probabilities, from `low` to
`high`, and predicts their observed purchase rate. Of all non-decreasing mappings, it minimises the
squared error on the run's labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadlens.functions.scores import is_probability
from leadlens.functions.sql import (
    with_sql_columns,
    aliased_columns,
    window_clause,
    quoted,
)
from leadlens.operators.evaluation import CLASS_COUNT_EXPRS, filter_valid_scores
from leadlens.operators.joins import lookup_join

# Bin the range join so that a score is compared only with the steps overlapping its probability band.
_BANDS = 1024


def fit_mappings(scores: DataFrame) -> DataFrame:
    """Fit a calibration mapping for every run with valid scores.

    Returns one row per step: run_id, low, high, row_count, buyers, calibrated_probability.

    Adjacent points pooled within any sorted range are also pooled in the global solution, so each
    range partition is pooled first and only the remaining steps are shuffled by run. Their rates are
    distinct fractions, so n rows yield at most about n^(2/3) steps, and typically about n^(1/3).
    """
    score_counts = (
        filter_valid_scores(scores)
        .filter("run_id IS NOT NULL")
        .groupBy("run_id", "probability")
        .agg(*aliased_columns(row_count="count(*)", buyers=CLASS_COUNT_EXPRS["buyers"]))
        .selectExpr(
            "run_id", "probability AS low", "probability AS high", "row_count", "buyers"
        )
    )
    partial_steps = _pool_violators_per_partition(
        score_counts.repartitionByRange("run_id", "low")
    )
    return with_sql_columns(
        _pool_violators_per_partition(partial_steps.repartition("run_id")),
        {"calibrated_probability": "buyers / row_count"},
    )


def apply_mappings(scores: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the rows with a probability in [0, 1], labelled or not, adding calibrated_probability.

    Each score uses the last step that starts at or below it, falling back to the first step. The
    calibrated probability is null if the run has no mapping.
    """
    step_window = window_clause(["run_id"], ["low"])
    intervals = mappings.selectExpr(
        "run_id",
        "calibrated_probability",
        f"IF(row_number() {step_window} = 1, 0D, low) AS _from",
        f"lead(low, 1, double('inf')) {step_window} AS _until",
    )
    banded_intervals = intervals.selectExpr(
        "*",
        f"explode(sequence({_band('_from')}, {_band('least(_until, 1D)')})) AS _band",
    )
    valid_scores = scores.filter(is_probability("probability")).drop(
        "calibrated_probability"
    )
    return (
        lookup_join(
            with_sql_columns(valid_scores, {"_band": _band("probability")}),
            banded_intervals,
            ["run_id", "_band"],
        )
        .filter("_from IS NULL OR (_from <= probability AND probability < _until)")
        .select(*map(quoted, valid_scores.columns), "calibrated_probability")
    )


def _band(probability: str) -> str:
    return f"int({probability} * {_BANDS})"


def _pool_violators_per_partition(steps: DataFrame) -> DataFrame:
    """Pool adjacent violators per partition, holding only one batch and the accumulated steps in memory."""

    def pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooled = []
        for batch in filter(len, batches):
            pooled = [_pool_violators(pa.concat_batches([*pooled, batch]))]
        yield from pooled

    return steps.sortWithinPartitions("run_id", "low").mapInArrow(
        pool_partition, steps.schema
    )


def _pool_violators(steps: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent sorted steps until the purchase rate is strictly increasing within each run."""
    run_ids, low, high, row_counts, buyers = (
        column.to_numpy(zero_copy_only=False) for column in steps.columns
    )
    while True:
        rate = buyers / row_counts
        block_starts = np.flatnonzero(
            np.r_[True, (run_ids[1:] != run_ids[:-1]) | (rate[1:] > rate[:-1])]
        )
        if len(block_starts) == len(rate):
            return pa.record_batch(
                [run_ids, low, high, row_counts, buyers], schema=steps.schema
            )
        run_ids = run_ids[block_starts]
        low = low[block_starts]
        high = np.maximum.reduceat(high, block_starts)
        row_counts = np.add.reduceat(row_counts, block_starts)
        buyers = np.add.reduceat(buyers, block_starts)
