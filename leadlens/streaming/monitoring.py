"""Streaming jobs that maintain running aggregates in the state store and upsert them into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlens.functions.sql import aliased_columns, quoted
from leadlens.operators.cleaning import nan_to_null
from leadlens.operators.evaluation import (
    CONFUSION_COUNT_EXPRS,
    IS_VALID_SCORE,
    add_classification_metrics,
)
from leadlens.operators.forms import Form, validate_domains
from leadlens.streaming.job import StreamJob, deduplicate_stream
from leadlens.streaming.tables import KeyedTable, last_write_wins

LATE_AFTER_SECONDS = 3600


def _build_upsert_job(
    aggregated_df: DataFrame, output: str, table_name: str
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregation, keyed on its first column."""
    key, *value_columns = aggregated_df.columns
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{output}/{table_name}",
        key,
        last_write_wins(*value_columns),
    )
    return StreamJob(
        aggregated_df, table.upsert, output, table.read, output_mode="update"
    )


def request_quality(requests_df: DataFrame, output: str, form: Form) -> StreamJob:
    """Maintain daily counts of total, rejected, incomplete, late and anonymous requests in the `days` table.

    There is no watermark, so a late request updates its submission day no matter how late it arrives.
    Requests are projected to their flags before deduplication to reduce the shuffle size.
    """
    flag_exprs = {
        "rejected": "NOT valid",
        "incomplete": " OR ".join(
            f"{quoted(field.name)} IS NULL" for field in form.fields
        ),
        "late": f"received_at > submitted_at + INTERVAL {LATE_AFTER_SECONDS} SECONDS",
        "anonymous": "customer_id IS NULL",
    }
    day_expr = "date(coalesce(submitted_at, received_at))"
    flagged_df = validate_domains(nan_to_null(requests_df), form).select(
        "request_id", *aliased_columns(request_day=day_expr, **flag_exprs)
    )
    count_aggs = aliased_columns(
        requests="count(*)", **{flag: f"count_if({flag})" for flag in flag_exprs}
    )
    daily_counts_df = (
        deduplicate_stream(flagged_df, "request_id")
        .groupBy("request_day")
        .agg(*count_aggs)
    )
    return _build_upsert_job(daily_counts_df, output, "days")


def run_metrics(scores_df: DataFrame, output: str) -> StreamJob:
    """Maintain skipped row counts, confusion counts and metrics per run_id in the `runs` table."""
    skipped_count_expr = f"count(*) - count_if({IS_VALID_SCORE})"
    counts_df = scores_df.groupBy("run_id").agg(
        *aliased_columns(skipped_rows=skipped_count_expr, **CONFUSION_COUNT_EXPRS)
    )
    return _build_upsert_job(add_classification_metrics(counts_df), output, "runs")
