"""Metric uncertainty: ROC AUC bounds without a sort, and a bootstrap confidence interval for F1."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.scores import METRICS
from leadlens.functions.sql import aliased_columns, window_clause
from leadlens.operators.evaluation import CLASS_COUNT_EXPRS
from leadlens.operators.joins import lookup_join
from leadlens.operators.ranking import (
    RANGE_BUCKET_COL,
    assign_range_bucket,
    quantile_edges,
)
from leadlens.schema import SEED


def approx_roc_auc(
    scores: DataFrame, by: Sequence[str], num_buckets: int = 512
) -> DataFrame:
    """Return class counts and auc_estimate, with auc_low and auc_high bounding the exact ROC AUC.

    Scores are bucketed at quantiles of each group's positive class, so only sketches and counts
    are shuffled. Pairs in different buckets, or tied on a boundary, are counted exactly. Each
    open interval holds at most 1.5 / num_buckets of the positives, which bounds the gap between
    auc_low and auc_high for any score distribution.
    """
    positives = scores.filter("prod_taken = 1")
    edges = positives.groupBy(*by).agg(
        *aliased_columns(edges=quantile_edges("probability", num_buckets))
    )
    bucket_counts = (
        assign_range_bucket(
            lookup_join(scores, edges, by),
            "probability",
            "edges",
            num_buckets - 1,
            RANGE_BUCKET_COL,
        )
        .groupBy(*by, RANGE_BUCKET_COL)
        .agg(*aliased_columns(**CLASS_COUNT_EXPRS))
        .selectExpr(
            "*",
            f"sum(non_buyers) {window_clause(by, [RANGE_BUCKET_COL])} - non_buyers / 2 AS beaten",
        )
    )
    pair_count_expr = "double(sum(buyers)) * sum(non_buyers)"
    totals = bucket_counts.groupBy(*by).agg(
        *aliased_columns(
            buyers="sum(buyers)",
            non_buyers="sum(non_buyers)",
            wins="sum(buyers * beaten)",
            doubt=f"sum(IF({RANGE_BUCKET_COL} % 2 = 0, buyers * (non_buyers / 2), 0D))",
            pairs=pair_count_expr,
        )
    )
    return totals.selectExpr(
        *by,
        "buyers",
        "non_buyers",
        "try_divide(wins, pairs) AS auc_estimate",
        "try_divide(wins - doubt, pairs) AS auc_low",
        "try_divide(least(wins + doubt, pairs), pairs) AS auc_high",
    )


def f1_confidence_interval(
    confusion_counts: DataFrame,
    by: Sequence[str] = (),
    confidence: float = 0.95,
    num_resamples: int = 40_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute scored_rows, f1_score and its bootstrap interval [f1_low, f1_high] from confusion counts.

    F1 depends only on a resample's true positive and error counts, which are multinomial, so
    the counts are resampled instead of the rows. The cost is independent of the row count.
    """
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_interval(
        true_positives: int, errors: int, true_negatives: int
    ) -> list[float]:
        if true_positives == 0:
            return [0.0, 0.0]
        counts = np.array([true_positives, errors, true_negatives])
        samples = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), num_resamples
        )
        f1_scores = 2 * samples[:, 0] / np.maximum(2 * samples[:, 0] + samples[:, 1], 1)
        return np.quantile(f1_scores, quantile_levels).tolist()

    @F.arrow_udf("array<double>")
    def bootstrap_interval_udf(counts: pa.Array) -> pa.Array:
        return pa.array(
            [bootstrap_interval(*row) for row in counts.to_pylist()],
            pa.list_(pa.float64()),
        )

    return confusion_counts.withColumn(
        "ends", bootstrap_interval_udf(F.expr("array(tp, fp + fn, tn)"))
    ).selectExpr(
        *by,
        "tp + fp + fn + tn AS scored_rows",
        f"{METRICS['f1_score']} AS f1_score",
        "ends[0] AS f1_low",
        "ends[1] AS f1_high",
    )
