"""Reports on the hold-out scores of previous training runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlens.functions.scores import METRICS, prediction
from leadlens.functions.sql import aliased_columns, window_clause
from leadlens.operators.evaluation import (
    CLASS_COUNT_EXPRS,
    PREDICTION_EXPR,
    metrics_from_bucketed_counts,
    bucketed_score_counts,
    score_metrics,
)
from leadlens.operators.joins import lookup_join, salted_join
from leadlens.operators.profiling import explode_segments
from leadlens.operators.ranking import RANGE_BUCKET_COL
from leadlens.operators.search_log import SETTINGS, best_candidates
from leadlens.runtime import get_shuffle_parallelism


def run_reports(runs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return one row of metrics per run, including runs with no valid scores."""
    metrics_df = runs_df.select("run_id").join(
        score_metrics(scores_df, ["run_id"]), "run_id", "left"
    )
    return metrics_df.selectExpr(
        "run_id",
        "coalesce(row_count, 0) AS scored_rows",
        *(f"coalesce(`{name}`, 0) AS `{name}`" for name in ("buyers", *METRICS)),
        "roc_auc",
    )


def metrics_by_segment(
    scores_df: DataFrame, customers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each run's metrics for every value of the given customer `columns`.

    `customers_df` must have one row per customer_id. Scores with no matching customer fall into
    the null segments.
    """
    projected_df = scores_df.select(
        "run_id", "customer_id", "score_id", "prod_taken", "probability"
    )
    enriched_df = salted_join(projected_df, customers_df, ["customer_id"])
    # Repartition by range bucket before exploding segments so the exploded rows are never shuffled.
    counts_df = bucketed_score_counts(enriched_df, ["run_id", *columns], like=scores_df)
    counts_df = counts_df.repartition(
        get_shuffle_parallelism(scores_df.sparkSession), "run_id", RANGE_BUCKET_COL
    )
    exploded_df = counts_df.selectExpr(
        "run_id",
        RANGE_BUCKET_COL,
        "probability",
        *CLASS_COUNT_EXPRS,
        explode_segments(columns),
    )
    group_keys = ["run_id", "column_name", "segment"]
    segment_counts_df = exploded_df.groupBy(
        *group_keys, RANGE_BUCKET_COL, "probability"
    ).agg(*aliased_columns(**{name: f"sum({name})" for name in CLASS_COUNT_EXPRS}))
    metric_columns = (
        "row_count",
        "buyers",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
    )
    return metrics_from_bucketed_counts(segment_counts_df, group_keys).select(
        *group_keys, *metric_columns
    )


def compare_runs(runs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compare each run's predictions with the previous run's, for customers scored by both.

    Each score is tagged as current for its own run and as previous for the next run. A single
    aggregation then selects each customer's latest score on both sides, avoiding a self-join.
    """
    previous_run_expr = (
        f"lag(run_id) {window_clause([], ['finished_at', 'run_id'])} AS previous_run_id"
    )
    run_pairs_df = runs_df.selectExpr("run_id", previous_run_expr).filter(
        "previous_run_id IS NOT NULL"
    )
    run_lookup_df = run_pairs_df.selectExpr(
        "run_id AS judged_run",
        "stack(2, run_id, true, previous_run_id, false) AS (run_id, is_now)",
    )
    is_correct = f"{PREDICTION_EXPR} = prod_taken"
    current_score_id = "IF(is_now, score_id, NULL)"
    previous_score_id = "IF(is_now, NULL, score_id)"
    paired_scores_df = (
        lookup_join(
            scores_df.filter("customer_id IS NOT NULL"),
            run_lookup_df,
            ["run_id"],
            "inner",
        )
        .groupBy("judged_run", "customer_id")
        .agg(
            *aliased_columns(
                p_now=f"max_by(probability, {current_score_id})",
                p_before=f"max_by(probability, {previous_score_id})",
                right_now=f"max_by({is_correct}, {current_score_id})",
                right_before=f"max_by({is_correct}, {previous_score_id})",
            )
        )
        .filter("p_now IS NOT NULL AND p_before IS NOT NULL")
    )
    count_exprs = {
        "shared_customers": "count(*)",
        "promoted": f"count_if({prediction('p_now')} > {prediction('p_before')})",
        "demoted": f"count_if({prediction('p_now')} < {prediction('p_before')})",
        "corrected": "count_if(right_now AND NOT right_before)",
        "spoiled": "count_if(right_before AND NOT right_now)",
    }
    changes_df = (
        paired_scores_df.withColumnRenamed("judged_run", "run_id")
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                **count_exprs, mean_abs_change="avg(abs(p_now - p_before))"
            )
        )
    )
    return run_pairs_df.join(changes_df, "run_id", "left").fillna(0, list(count_exprs))


def run_overview(
    runs_df: DataFrame,
    candidates_df: DataFrame,
    fits_df: DataFrame,
    scores_df: DataFrame,
) -> DataFrame:
    """Summarize each run's hyperparameter search size, best CV score, test metrics and prediction changes.

    A run's search_id equals its run_id. The first run has no predecessor, so its promoted and
    demoted counts are null.
    """
    fit_counts_df = fits_df.groupBy("candidate_id").agg(
        *aliased_columns(fits="count(*)")
    )
    search_sizes_df = (
        candidates_df.join(fit_counts_df, "candidate_id", "left")
        .groupBy(*aliased_columns(run_id="search_id"))
        .agg(*aliased_columns(candidates="count(*)", fits="sum(fits)"))
    )
    best_scores_df = best_candidates(candidates_df, fits_df).selectExpr(
        "search_id AS run_id", "best_cv_f1"
    )
    metric_columns = ["scored_rows", "buyers", "tp", "fp", "f1_score"]
    return (
        runs_df.join(search_sizes_df, "run_id", "left")
        .join(best_scores_df, "run_id", "left")
        .join(
            score_metrics(scores_df, ["run_id"]).withColumnRenamed(
                "row_count", "scored_rows"
            ),
            "run_id",
            "left",
        )
        .join(compare_runs(runs_df, scores_df), "run_id", "left")
        .select(
            "run_id",
            "candidates",
            "fits",
            *SETTINGS,
            "best_cv_f1",
            *metric_columns,
            "roc_auc",
            "promoted",
            "demoted",
        )
        .fillna(0, ["candidates", "fits", *metric_columns])
    )
