"""Shared query inputs built from the standard tables: the form definition and a scoring model."""

from __future__ import annotations

from pyspark.sql import SparkSession

from leadlens.forest.examples import TrainingSet
from leadlens.models.purchase_model import PurchaseModel
from leadlens.models.store import current_version, publish_model
from leadlens.operators.forms import Form
from leadlens.sources.tables import load_table


def load_form(spark: SparkSession, data_dir: str) -> Form:
    """Load the form definition from the form_fields table."""
    return Form.from_table(load_table(spark, data_dir, "form_fields"))


def fit_compact_model(spark: SparkSession, data_dir: str) -> PurchaseModel:
    """Fit a compact, class-balanced model on train_leads using all features."""
    return PurchaseModel.fit(TrainingSet.of(load_table(spark, data_dir, "train_leads")))


def ensure_model_published(spark: SparkSession, data_dir: str, model_store: str) -> str:
    """Publish a compact model if `model_store` has no current version, and return the store path."""
    if current_version(spark, model_store) is None:
        publish_model(spark, fit_compact_model(spark, data_dir), model_store)
    return model_store
