"""Queries that fit a compact model on train_leads and score requests or customers with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.forest.examples import TrainingSet
from leadlens.jobs.score import score_requests
from leadlens.models import scoring
from leadlens.models.purchase_model import PurchaseModel
from leadlens.operators.encoding import select_features
from leadlens.plans.inputs import fit_compact_model, load_form, ensure_model_published
from leadlens.runtime import new_scratch_path
from leadlens.schema import (
    FEATURES,
    LABEL,
    PITCH_FEATURES,
    PRE_CONTACT_FEATURES,
    PRODUCTS,
)
from leadlens.sources.tables import load_table, table_path, write_table


def _load_undecided_customers(
    spark: SparkSession, data_dir: str, features: tuple[str, ...]
) -> DataFrame:
    prospects_df = load_table(spark, data_dir, "prospects")
    return scoring.get_undecided_customers(
        prospects_df.selectExpr("customer_id", "row_no", LABEL, *features)
    )


def _fit_pre_contact_model(spark: SparkSession, data_dir: str) -> PurchaseModel:
    train_df = load_table(spark, data_dir, "train_leads")
    roles = select_features(train_df, exclude=["lead_id", LABEL, *PITCH_FEATURES])
    return PurchaseModel.fit(TrainingSet.of(train_df, roles))


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request's purchase probability and priority, without form validation."""
    requests_df = (
        load_table(spark, data_dir, "score_requests")
        .selectExpr("request_id", *FEATURES)
        .distinct()
    )
    scored_df = scoring.with_priority(
        fit_compact_model(spark, data_dir).score(requests_df)
    )
    return scored_df.select("request_id", *scoring.SCORE_COLUMNS)


def batch_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a model, run the scoring job and return each distinct request's validity and prediction."""
    model_store = ensure_model_published(
        spark, data_dir, new_scratch_path(spark, "models")
    )
    requests_path = table_path(data_dir, "score_requests")
    output_dir = output or new_scratch_path(spark, "scored")
    scored_df = score_requests(
        spark, requests_path, output_dir, model_store, load_form(spark, data_dir)
    )
    return scored_df.select("request_id", "valid", *scoring.SCORE_COLUMNS)


def pre_contact_call_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a ranked call list of undecided customers, scored without pitch features."""
    call_list_df = scoring.build_call_list(
        _load_undecided_customers(spark, data_dir, PRE_CONTACT_FEATURES),
        _fit_pre_contact_model(spark, data_dir),
    )
    return write_table(call_list_df, output or new_scratch_path(spark, "call-list"))


def explain_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature score contributions for each customer on the call list."""
    customers_df = _load_undecided_customers(spark, data_dir, PRE_CONTACT_FEATURES)
    return scoring.explain_scores(
        customers_df, _fit_pre_contact_model(spark, data_dir), PRE_CONTACT_FEATURES
    )


def what_if_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each undecided customer for every product and flag the highest-scoring product."""
    customers_df = _load_undecided_customers(spark, data_dir, FEATURES)
    return scoring.what_if_products(
        customers_df, fit_compact_model(spark, data_dir), PRODUCTS
    )
