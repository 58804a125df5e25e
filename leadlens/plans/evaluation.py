"""Queries that evaluate past training runs on their holdout scores (model_runs, holdout_scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.models.scoring import with_priority
from leadlens.operators import calibration, evaluation, run_history, uncertainty
from leadlens.operators.cleaning import latest_rows, normalize_text
from leadlens.runtime import new_scratch_path
from leadlens.schema import TEXT_FEATURES
from leadlens.sources.tables import load_table, write_report, write_table

_RUN = ["run_id"]


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(load_table(spark, data_dir, "holdout_scores"))


def _confusion_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_load_valid_scores(spark, data_dir), _RUN)


def _metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.add_classification_metrics(
        _confusion_counts_by_run(spark, data_dir)
    )


def campaign_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class, contact priority and formatted percentage for each holdout score."""
    return with_priority(load_table(spark, data_dir, "holdout_scores")).drop(
        "prod_taken", "probability"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy: the fraction of predictions that are correct."""
    return _metrics_by_run(spark, data_dir).select("run_id", "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision: the fraction of predicted buyers who are actual buyers."""
    return _metrics_by_run(spark, data_dir).select("run_id", "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's recall: the fraction of actual buyers who are predicted as buyers."""
    return _metrics_by_run(spark, data_dir).select("run_id", "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's F1 score for the positive class (buyers)."""
    return _metrics_by_run(spark, data_dir).select("run_id", "f1_score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return evaluation.score_metrics(_load_valid_scores(spark, data_dir), _RUN).select(
        "run_id", "roc_auc"
    )


def report_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's confusion counts and metrics to a JSON report and read it back."""
    return write_report(
        _metrics_by_run(spark, data_dir), output or new_scratch_path(spark, "metrics")
    )


def evaluation_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write JSON metrics, including ROC AUC, for every run in model_runs and read them back."""
    reports = run_history.run_reports(
        load_table(spark, data_dir, "model_runs"), _load_valid_scores(spark, data_dir)
    )
    return write_report(reports, output or new_scratch_path(spark, "run-reports"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by actual and predicted class, including zero counts."""
    return evaluation.confusion_matrix(_confusion_counts_by_run(spark, data_dir), _RUN)


def classification_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's per-class metrics with their macro and weighted averages."""
    report = evaluation.classification_report(
        _confusion_counts_by_run(spark, data_dir), _RUN
    )
    return write_report(report, output or new_scratch_path(spark, "class-reports"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC and precision-recall curves, using every distinct score as a threshold."""
    return evaluation.roc_curve(_load_valid_scores(spark, data_dir), _RUN)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold that maximises each run's F1, along with the F1 at the default threshold."""
    return evaluation.best_f1_threshold(_load_valid_scores(spark, data_dir), _RUN)


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative gains (buyers reached) and lift by score decile."""
    return evaluation.campaign_gains(
        _load_valid_scores(spark, data_dir), _RUN, "score_id"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with observed purchase rates."""
    return evaluation.score_calibration(_load_valid_scores(spark, data_dir), _RUN)


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a calibration mapping on each run's labelled scores, save it and apply it to all the run's scores."""
    scores = load_table(spark, data_dir, "holdout_scores")
    mappings = write_table(
        calibration.fit_mappings(scores),
        output or new_scratch_path(spark, "calibration"),
    )
    return calibration.apply_mappings(
        scores.select("score_id", "run_id", "probability"), mappings
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics per customer segment to show where the model underperforms."""
    text_features_df = load_table(spark, data_dir, "prospects").selectExpr(
        "customer_id", "row_no", *TEXT_FEATURES
    )
    customers = normalize_text(latest_rows(text_features_df, "customer_id", "row_no"))
    return run_history.metrics_by_segment(
        _load_valid_scores(spark, data_dir), customers, TEXT_FEATURES
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer priority changes between consecutive runs, and how many fixed or introduced errors."""
    return run_history.compare_runs(
        load_table(spark, data_dir, "model_runs"), _load_valid_scores(spark, data_dir)
    )


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's hyperparameter search, best parameters, test metrics and priority changes."""
    tracking_tables = (
        load_table(spark, data_dir, name)
        for name in ("model_runs", "search_candidates", "fold_scores")
    )
    return run_history.run_overview(
        *tracking_tables, _load_valid_scores(spark, data_dir)
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC with guaranteed bounds, without shuffling the scores."""
    return uncertainty.approx_roc_auc(_load_valid_scores(spark, data_dir), _RUN)


def f1_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's F1 to distinguish real improvements from noise."""
    return uncertainty.f1_confidence_interval(
        _confusion_counts_by_run(spark, data_dir), _RUN
    )
