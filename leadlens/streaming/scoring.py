"""Streaming jobs that score incoming requests. Each loads the store's current model once at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlens.functions.scores import priority
from leadlens.functions.sql import column_list, aliased_columns
from leadlens.models.scoring import score_form_requests, score_valid_requests
from leadlens.models.store import load_model
from leadlens.operators.forms import Form, conform_records, validate_domains
from leadlens.schema import FEATURES
from leadlens.streaming.job import StreamJob, deduplicate_stream
from leadlens.streaming.tables import AppendTable, KeyedTable, held


def score_requests(
    requests_df: DataFrame,
    output: str,
    model_store: str,
    form: Form,
    key: str = "request_id",
) -> StreamJob:
    """Score typed requests into the `scored` table, routing those that fail form validation to `quarantine`.

    Requests are deduplicated on `key`, and rows record their model_version. The model is not part
    of the checkpoint, so a job restarted after retraining picks up the new model without losing
    or duplicating requests.
    """
    spark = requests_df.sparkSession
    model = load_model(spark, model_store)
    scored_table = AppendTable(spark, f"{output}/scored")
    quarantine_table = AppendTable(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            scored_df, rejected_df = score_valid_requests(batch_df, model)
            quarantine_table.append(rejected_df, batch_id)
            scored_table.append(scored_df, batch_id)

    def read_result() -> DataFrame:
        return scored_table.read().unionByName(
            quarantine_table.read(), allowMissingColumns=True
        )

    return StreamJob(
        deduplicate_stream(validate_domains(requests_df, form), key),
        write_batch,
        output,
        read_result,
    )


def score_posts(
    posts_df: DataFrame, output: str, model_store: str, form: Form
) -> StreamJob:
    """Conform untyped submissions to the form's schema and score them with `score_requests`."""
    return score_requests(
        conform_records(posts_df, form), output, model_store, form, key="post_id"
    )


def customer_priority(
    requests_df: DataFrame, output: str, model_store: str
) -> StreamJob:
    """Maintain each customer's request count and latest request priority in the `customers` table.

    Requests are ordered by submission time, with request_id as the tiebreaker. Each micro-batch is
    reduced to the latest request per customer before scoring, which limits skew from high-volume accounts.
    """
    spark = requests_df.sparkSession
    model = load_model(spark, model_store)
    recency_expr = "struct(requested_at, request_id)"
    latest_columns = ("requested_at", "request_id", "probability", "priority")
    merge_exprs = {"requests": "sum(requests)"} | {
        name: f"max_by({name}, {recency_expr})" for name in latest_columns
    }
    customers_table = KeyedTable(
        spark, f"{output}/customers", "customer_id", merge_exprs
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_request_expr = f"max_by(struct(requested_at, request_id, {column_list(FEATURES)}), {recency_expr})"
        latest_df = batch_df.groupBy("customer_id").agg(
            *aliased_columns(requests="count(*)", request=latest_request_expr)
        )
        scored_df = score_form_requests(
            latest_df.select("customer_id", "requests", "request.*"), model
        )
        customers_table.upsert(
            scored_df.selectExpr("*", f"{priority('probability')} AS priority"),
            batch_id,
        )

    customer_requests_df = requests_df.filter("customer_id IS NOT NULL").selectExpr(
        "request_id",
        "customer_id",
        "coalesce(submitted_at, received_at) AS requested_at",
        *FEATURES,
    )
    return StreamJob(
        deduplicate_stream(customer_requests_df, "request_id"),
        write_batch,
        output,
        customers_table.read,
    )
