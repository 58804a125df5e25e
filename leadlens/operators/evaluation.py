"""Exact evaluation of purchase scores, per group.

Score rows must have a `prod_taken` of 0 or 1 and a `probability` in [0, 1], as returned by
`filter_valid_scores`. `by` lists the grouping columns that identify a model or segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlens.functions.scores import METRICS, is_probability, outcome_text, prediction
from leadlens.functions.sql import (
    with_sql_columns,
    aliased_columns,
    window_clause,
    stack_expr,
)
from leadlens.operators.ranking import (
    RANGE_BUCKET_COL,
    split_ordered_groups,
    running_totals,
    with_range_buckets,
)

IS_VALID_SCORE = f"prod_taken IN (0, 1) AND {is_probability('probability')}"
PREDICTION_EXPR = prediction("probability")

# (actual, predicted) for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CONFUSION_COUNT_EXPRS = {
    name: f"count_if({IS_VALID_SCORE} AND prod_taken = {actual} AND {PREDICTION_EXPR} = {predicted})"
    for name, (actual, predicted) in CONFUSION_CELLS.items()
}
CLASS_COUNT_EXPRS = {
    "buyers": "count_if(prod_taken = 1)",
    "non_buyers": "count_if(prod_taken = 0)",
}
_CLASS_METRICS = ("precision", "recall", "f1_score")
_SCORE_DESC_ORDER = ["-probability"]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a binary label and a valid probability."""
    return scores.filter(IS_VALID_SCORE)


def confusion_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tp, fp, fn and tn, with buyers as the positive class."""
    return scores.groupBy(*by).agg(*aliased_columns(**CONFUSION_COUNT_EXPRS))


def add_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1_score to confusion counts; 0 where undefined."""
    return with_sql_columns(counts, METRICS)


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to four labelled rows per group, including zero counts."""
    cells = {
        name: [str(actual), str(predicted), name]
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return counts.selectExpr(
        *by, stack_expr(cells, "cell", "actual", "predicted", "row_count")
    ).selectExpr(
        *by,
        "actual",
        "predicted",
        f"{outcome_text('actual')} AS actual_label",
        f"{outcome_text('predicted')} AS predicted_label",
        "row_count",
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics for each class present in the confusion counts, plus macro and weighted averages."""
    cells_by_class = {"0": ["tn", "fn", "fp", "tp"], "1": ["tp", "fp", "fn", "tn"]}
    class_metrics = add_classification_metrics(
        counts.selectExpr(*by, stack_expr(cells_by_class, "class", *CONFUSION_CELLS))
    )
    entries = class_metrics.filter("tp + fp + fn > 0").selectExpr(
        "*",
        "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', tp + fn) AS (entry, weight)",
    )
    mean_exprs = {
        name: f"sum(`{name}` * weight) / sum(weight)" for name in _CLASS_METRICS
    }
    return entries.groupBy(*by, "entry").agg(
        *aliased_columns(**mean_exprs, support="sum(tp + fn)", accuracy="max(accuracy)")
    )


def _count_classes_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by, "probability").agg(*aliased_columns(**CLASS_COUNT_EXPRS))


def bucketed_score_counts(
    scores: DataFrame, by: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Count buyers and non_buyers per group and distinct probability, and add RANGE_BUCKET_COL.

    Bucket boundaries are estimated from `like` if given, otherwise from `scores`.
    """
    return with_range_buckets(
        _count_classes_by_score(scores, by),
        ["probability"],
        scores if like is None else like,
    )


def score_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row_count, buyers, confusion counts, classification metrics and the exact roc_auc.

    roc_auc is the fraction of (buyer, non-buyer) pairs in which the buyer scores higher, with ties
    counting as half; it is null unless both classes are present.
    """
    return metrics_from_bucketed_counts(bucketed_score_counts(scores, by), by)


def metrics_from_bucketed_counts(
    bucketed_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute `score_metrics` from the output of `bucketed_score_counts`.

    Pairs are counted without being materialised: first within each score bucket, then across buckets.
    """
    negatives_below = f"sum(non_buyers) {window_clause([*by, RANGE_BUCKET_COL], ['probability'])} - non_buyers / 2"
    bucket_totals = (
        bucketed_counts.selectExpr("*", f"buyers * ({negatives_below}) AS wins")
        .groupBy(*by, RANGE_BUCKET_COL)
        .agg(
            *aliased_columns(
                wins="sum(wins)",
                tp=f"sum(buyers * {PREDICTION_EXPR})",
                fp=f"sum(non_buyers * {PREDICTION_EXPR})",
                fn=f"sum(buyers * (1 - {PREDICTION_EXPR}))",
                tn=f"sum(non_buyers * (1 - {PREDICTION_EXPR}))",
            )
        )
    )
    totals = (
        bucket_totals.selectExpr(
            "*",
            f"double(sum(fp + tn) {window_clause(by, [RANGE_BUCKET_COL])} - fp - tn) AS below",
        )
        .groupBy(*by)
        .agg(
            *aliased_columns(
                **{cell: f"coalesce(sum({cell}), 0)" for cell in CONFUSION_CELLS},
                roc_auc="try_divide(sum(wins + (tp + fn) * below), double(sum(tp + fn)) * sum(fp + tn))",
            )
        )
    )
    return with_sql_columns(
        totals, {"row_count": "tp + fp + fn + tn", "buyers": "tp + fn", **METRICS}
    )


def _threshold_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts with each distinct score as the threshold, predicting 1 at or above it."""
    bucketed_counts = with_range_buckets(
        _count_classes_by_score(scores, by), _SCORE_DESC_ORDER, scores
    )
    return running_totals(
        bucketed_counts, by, _SCORE_DESC_ORDER, list(CLASS_COUNT_EXPRS)
    ).selectExpr(
        *by,
        "probability AS threshold",
        "buyers_so_far AS tp",
        "non_buyers_so_far AS fp",
        "buyers_total - buyers_so_far AS fn",
        "non_buyers_total - non_buyers_so_far AS tn",
    )


def roc_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with a point for every distinct score."""
    return _threshold_counts(scores, by).selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def best_f1_threshold(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest threshold that maximises F1, its metrics, and the F1 at the default threshold."""
    # The default threshold selects the same rows as the lowest score that it classifies as positive.
    default_f1_expr = (
        f"min_by(f1_score, IF({prediction('threshold')} = 1, threshold, NULL))"
    )
    best_expr = (
        "max(struct(f1_score, threshold, tp + fp AS contacted, precision, recall))"
    )
    return (
        add_classification_metrics(_threshold_counts(scores, by))
        .groupBy(*by)
        .agg(
            *aliased_columns(
                best=best_expr, default_f1=f"coalesce({default_f1_expr}, 0D)"
            )
        )
        .select(*by, "best.*", "default_f1")
        .select(*by, "threshold", "contacted", *_CLASS_METRICS, "default_f1")
    )


def campaign_gains(scores: DataFrame, by: Sequence[str], row_id: str) -> DataFrame:
    """Compute buyers, cumulative gain and lift for each decile of each group, highest scores first.

    Ties are broken by the unique `row_id`, so the deciles have exact sizes.
    """

    def add_decile_boundaries(groups: DataFrame) -> DataFrame:
        return groups.selectExpr(
            "*", "transform(sequence(1, 9), k -> (k * size + 9) div 10) AS cuts"
        )

    order = [*_SCORE_DESC_ORDER, row_id]
    deciles = (
        split_ordered_groups(
            with_range_buckets(scores, order),
            by,
            order,
            10,
            add_decile_boundaries,
            "tenth",
        )
        .groupBy(*by, "tenth")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                buyers=CLASS_COUNT_EXPRS["buyers"],
                lowest="min(probability)",
            )
        )
    )
    total_buyers = f"sum(buyers) {window_clause(by)}"
    return deciles.selectExpr(
        *by,
        "tenth + 1 AS decile",
        "row_count",
        "buyers",
        "lowest AS min_probability",
        f"try_divide(sum(buyers) {window_clause(by, ['tenth'])}, {total_buyers}) AS captured_share",
        f"try_divide(buyers / row_count, {total_buyers} / sum(row_count) {window_clause(by)}) AS lift",
    )


def score_calibration(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute predicted and observed purchase rates and the Brier score per 0.1-wide probability band."""
    banded_scores = scores.selectExpr(
        "*", "int(least(floor(10 * probability), 9)) AS band"
    )
    return banded_scores.groupBy(*by, "band").agg(
        *aliased_columns(
            row_count="count(*)",
            buyers=CLASS_COUNT_EXPRS["buyers"],
            mean_probability="avg(probability)",
            purchase_rate="avg(prod_taken)",
            brier="avg((probability - prod_taken) * (probability - prod_taken))",
        )
    )
