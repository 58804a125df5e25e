"""Physical plans: column pruning, predicate pushdown, and steps that avoid shuffles and Python UDFs."""

import re

import pytest

from leadlens.forest.examples import TrainingSet
from leadlens.forest.settings import ForestSettings
from leadlens.models.purchase_model import PurchaseModel
from leadlens.models.scoring import score_valid_requests
from leadlens.operators.forms import STANDARD_FORM, conform_records, validate_domains
from leadlens.plans import evaluation, features, preparation, requests
from leadlens.sources.tables import load_table
from tests.support import get_physical_plan


def get_scanned_columns(df):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {
        column.partition(":")[0]
        for schema in read_schemas
        for column in schema.split(",")
        if column
    }


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


@pytest.mark.parametrize(
    "query, columns",
    [
        (evaluation.roc_auc, "run_id prod_taken probability"),
        (preparation.class_distribution, "row_no customer_id prod_taken"),
        (
            requests.request_conversion,
            "request_id received_at product_pitched row_no customer_id prod_taken",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, query, columns):
    assert get_scanned_columns(query(spark, tiny_dir)) == set(columns.split())


def test_confusion_matrix_pushes_down_filters_and_shuffles_once(spark, tiny_dir):
    matrix_df = evaluation.confusion_matrix(spark, tiny_dir)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", get_physical_plan(matrix_df))
    assert (
        "In(prod_taken" in pushed_filters
        and "LessThanOrEqual(probability" in pushed_filters
    )
    assert count_shuffles(matrix_df) == 1


@pytest.mark.parametrize(
    "query",
    [features.standard_scale, features.stratified_folds, features.balanced_weights],
)
def test_fitted_statistics_are_applied_without_shuffle(spark, tiny_dir, query):
    assert count_shuffles(query(spark, tiny_dir)) == 0


def test_compact_model_scores_posts_without_shuffle_or_python_udf(spark, tiny_dir):
    training = TrainingSet.of(load_table(spark, tiny_dir, "train_leads"))
    model = PurchaseModel.fit(
        training, ForestSettings(n_estimators=2, max_depth=2, learner="mllib")
    )
    posts_df = conform_records(load_table(spark, tiny_dir, "form_posts"), STANDARD_FORM)
    scored_df, _ = score_valid_requests(
        validate_domains(posts_df, STANDARD_FORM), model
    )
    assert count_shuffles(scored_df) == 0
    assert not re.search("Python|InArrow", get_physical_plan(scored_df))
