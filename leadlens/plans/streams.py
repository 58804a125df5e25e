"""Queries that replay a standard table through a streaming job and return the job's output.

Rerunning a query with the same `output` resumes from the checkpoint in that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.forest.settings import PRODUCTION
from leadlens.jobs.retrain import Retraining
from leadlens.models.scoring import SCORE_COLUMNS
from leadlens.plans.inputs import load_form, ensure_model_published
from leadlens.runtime import run_concurrently, new_scratch_path
from leadlens.schema import FEATURES, LABEL
from leadlens.sources import files
from leadlens.sources.tables import SCHEMAS, load_table, table_path
from leadlens.streaming import ingest, monitoring, scoring
from leadlens.streaming.job import copy_to_landing, read_parquet_stream, replay_table


def _replay_as_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> DataFrame:
    return replay_table(
        spark, table_path(data_dir, name), SCHEMAS[name], f"{folder}/landing"
    )


def _prepare_replay_and_model_store(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> list:
    """Concurrently prepare a table's replay stream and a store with a model fitted on train_leads."""
    return run_concurrently(
        spark,
        lambda: _replay_as_stream(spark, data_dir, name, folder),
        lambda: ensure_model_published(spark, data_dir, f"{folder}/models"),
    )


def stream_register_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each delivered file's registration counts incrementally as its lines arrive."""
    output_dir = output or new_scratch_path(spark, "line-counts")
    lines_df = _replay_as_stream(spark, data_dir, "csv_lines", output_dir)
    headers_df = load_table(spark, data_dir, "csv_files")
    return ingest.register_counts(lines_df, headers_df, output_dir).catch_up()


def stream_clean_prospects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming customer rows and route them by whether they have a label."""
    output_dir = output or new_scratch_path(spark, "routed")
    job = ingest.clean_prospects(
        _replay_as_stream(spark, data_dir, "prospects", output_dir), output_dir
    )
    return job.catch_up().selectExpr(
        "row_no", "customer_id", "destination", LABEL, *FEATURES
    )


def stream_upsert_prospects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert revisions and late-arriving labels, keeping the latest row for each customer."""
    output_dir = output or new_scratch_path(spark, "customers")
    return ingest.upsert_prospects(
        _replay_as_stream(spark, data_dir, "prospects", output_dir), output_dir
    ).catch_up()


def stream_request_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total, rejected, incomplete, late and anonymous requests per submission date."""
    output_dir = output or new_scratch_path(spark, "request-quality")
    requests_df = _replay_as_stream(spark, data_dir, "score_requests", output_dir)
    return monitoring.request_quality(
        requests_df, output_dir, load_form(spark, data_dir)
    ).catch_up()


def stream_run_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each run's confusion matrix and metrics incrementally as holdout scores arrive."""
    output_dir = output or new_scratch_path(spark, "run-metrics")
    return monitoring.run_metrics(
        _replay_as_stream(spark, data_dir, "holdout_scores", output_dir), output_dir
    ).catch_up()


def stream_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and score a stream of typed requests, with the same results as batch scoring."""
    output_dir = output or new_scratch_path(spark, "scored")
    requests_df, model_store = _prepare_replay_and_model_store(
        spark, data_dir, "score_requests", output_dir
    )
    job = scoring.score_requests(
        requests_df, output_dir, model_store, load_form(spark, data_dir)
    )
    return job.catch_up().select("request_id", "valid", *SCORE_COLUMNS)


def stream_score_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Conform, validate and score a stream of form submissions."""
    output_dir = output or new_scratch_path(spark, "scored")
    posts_df, model_store = _prepare_replay_and_model_store(
        spark, data_dir, "form_posts", output_dir
    )
    job = scoring.score_posts(
        posts_df, output_dir, model_store, load_form(spark, data_dir)
    )
    return job.catch_up().select("post_id", "valid", *SCORE_COLUMNS)


def stream_customer_priority(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's contact priority from their latest request."""
    output_dir = output or new_scratch_path(spark, "priorities")
    requests_df, model_store = _prepare_replay_and_model_store(
        spark, data_dir, "score_requests", output_dir
    )
    return (
        scoring.customer_priority(requests_df, output_dir, model_store)
        .catch_up()
        .drop("requested_at")
    )


def stream_model_rollover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each distinct request's prediction and the model_version that produced it.

    The earlier half of the requests is scored with a model fitted on train_leads. The job then
    stops, retraining on prospects publishes the production forest, and the job restarts from its
    checkpoint to score the later half.
    """
    output_dir = output or new_scratch_path(spark, "rollover")
    form = load_form(spark, data_dir)
    requests_path = table_path(data_dir, "score_requests")
    schema = SCHEMAS["score_requests"]
    model_store = ensure_model_published(spark, data_dir, f"{output_dir}/models")
    day_expr = "coalesce(unix_date(date(received_at)), 0)"
    # Persist the midpoint so the split is stable across restarts, even if the table has grown.
    if not files.exists(spark, f"{output_dir}/midpoint.json"):
        median_df = load_table(spark, data_dir, "score_requests").selectExpr(
            f"percentile_approx({day_expr}, 0.5)"
        )
        files.write_json_document(
            spark, f"{output_dir}/midpoint.json", median_df.first()[0] or 0
        )
    midpoint = files.read_json_document(spark, f"{output_dir}/midpoint.json")

    def replay_and_score(phase: str, predicate: str) -> DataFrame:
        copy_to_landing(
            spark,
            requests_path,
            schema,
            f"{output_dir}/landing/{phase}",
            rows=predicate,
        )
        requests_df = read_parquet_stream(spark, f"{output_dir}/landing/*/*", schema)
        return scoring.score_requests(
            requests_df, output_dir, model_store, form
        ).catch_up()

    replay_and_score("early", f"{day_expr} < {midpoint}")
    Retraining(
        spark,
        table_path(data_dir, "prospects"),
        f"{output_dir}/retraining",
        model_store,
        candidates=[PRODUCTION],
    ).run()
    return replay_and_score("late", f"{day_expr} >= {midpoint}").select(
        "request_id", "model_version", "valid", *SCORE_COLUMNS
    )
