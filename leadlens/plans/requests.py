"""Queries that validate and monitor form submissions (score_requests and form_posts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.jobs.score import validate_requests
from leadlens.operators import forms, monitoring
from leadlens.operators.encoding import STANDARD_ROLES
from leadlens.plans.inputs import load_form
from leadlens.runtime import new_scratch_path, spread
from leadlens.schema import FEATURES, TEXT_FEATURES
from leadlens.sources.tables import load_table, table_path


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "score_requests")


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each distinct form submission to the model's input schema, applying the form's defaults."""
    posts_df = spread(
        load_table(spark, data_dir, "form_posts").select("post_id", "answers")
    )
    return forms.conform_records(posts_df, load_form(spark, data_dir)).distinct()


def validate_domains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected requests separately and return each distinct request's validation result."""
    requests_path = table_path(data_dir, "score_requests")
    form = load_form(spark, data_dir)
    validated_df = validate_requests(
        spark, requests_path, output or new_scratch_path(spark, "validated"), form
    )
    return validated_df.select("request_id", "valid", "broken_count", "broken_fields")


def form_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data and the distinct requests against the form's constraints."""
    form = load_form(spark, data_dir)
    train_coverage_df = forms.form_coverage(
        load_table(spark, data_dir, "train_leads"), form
    )
    request_coverage_df = forms.form_coverage(
        _load_requests(spark, data_dir).selectExpr("request_id", *FEATURES).distinct(),
        form,
    )
    return train_coverage_df.selectExpr("'train_leads' AS source", "*").union(
        request_coverage_df.selectExpr("'score_requests'", "*")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request categories absent from the training data, which the model encodes as all zeros."""
    train_df = load_table(spark, data_dir, "train_leads")
    return monitoring.unseen_categories(
        train_df, _load_requests(spark, data_dir), TEXT_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request feature's monthly drift (PSI) from the training data."""
    train_df = load_table(spark, data_dir, "train_leads")
    return monitoring.feature_drift(
        train_df, _load_requests(spark, data_dir), STANDARD_ROLES
    )


def request_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate of requesting customers by month and pitched product."""
    return monitoring.request_conversion(
        _load_requests(spark, data_dir), load_table(spark, data_dir, "prospects")
    )
