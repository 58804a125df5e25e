"""Purchase model training, persistence, validation and inspection."""

import math
import time
from collections import Counter
from dataclasses import replace

import pytest

from leadlens.forest.examples import TrainingSet
from leadlens.forest.settings import COMPACT, PRODUCTION, ForestSettings
from leadlens.forest.shallow import ShallowForest
from leadlens.models import scoring
from leadlens.models.purchase_model import PurchaseModel
from leadlens.operators.encoding import FeatureRoles
from tests.customers import ROLES, SCHEMA, make_customers
from tests.support import create_df, pairwise_auc, records, collect_sorted_tuples

SHALLOW_FOREST_SETTINGS = ForestSettings(n_estimators=12, max_depth=6, learner="mllib")
DEEP_FOREST_SETTINGS = ForestSettings(n_estimators=12, min_samples_split=10)
BOTH_LEARNERS = pytest.mark.parametrize(
    "settings", [SHALLOW_FOREST_SETTINGS, DEEP_FOREST_SETTINGS], ids=["shallow", "deep"]
)


@pytest.fixture(scope="module")
def train(spark):
    return create_df(
        spark, SCHEMA, [*make_customers(700), {"id": 700, "prod_taken": 2}, {"id": 701}]
    )


@pytest.fixture(scope="module")
def unseen(spark):
    edge_cases = [
        {"id": -1, "prod_taken": 0},
        {"id": -2, "prod_taken": 0, "age": 10**9, "product": "never\nseen"},
    ]
    return create_df(spark, SCHEMA, make_customers(300, seed=1) + edge_cases)


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet.of(train, ROLES)


@pytest.fixture(scope="module")
def model(training):
    return PurchaseModel.fit(training, SHALLOW_FOREST_SETTINGS)


def compute_f1(rows):
    true_positives = sum(
        row["prod_taken"] == 1 and row["probability"] > 0.5 for row in rows
    )
    return (
        2
        * true_positives
        / sum(row["prod_taken"] + (row["probability"] > 0.5) for row in rows)
    )


def test_mllib_is_used_only_with_supported_settings():
    assert (COMPACT.learner, PRODUCTION.learner) == ("mllib", "deep")
    for unsupported_setting in ({"max_depth": None}, {"min_samples_split": 5}):
        with pytest.raises(ValueError, match="MLlib"):
            replace(COMPACT, **unsupported_setting)


@BOTH_LEARNERS
def test_model_with_large_vocabulary_keeps_learner_and_round_trips(
    spark, tmp_path, settings
):
    rows = [
        row | {"product": f"note {row['id']}"} if row["product"] == "Basic" else row
        for row in make_customers(700)
    ]
    train_df = create_df(spark, SCHEMA, rows)
    fitted = PurchaseModel.fit(TrainingSet.of(train_df, ROLES), settings)
    assert (
        isinstance(fitted.forest, ShallowForest)
        == (settings is SHALLOW_FOREST_SETTINGS)
        and fitted.encoder.width > 300
    )
    fitted.save(spark, str(tmp_path))
    loaded = PurchaseModel.load(spark, str(tmp_path))
    before_df, after_df = (
        m.score(train_df).select("id", "probability") for m in (fitted, loaded)
    )
    assert collect_sorted_tuples(before_df) == collect_sorted_tuples(after_df)


@BOTH_LEARNERS
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(
    spark, unseen, settings, label
):
    train_df = create_df(
        spark, SCHEMA, [row | {"prod_taken": label} for row in make_customers(2)]
    )
    fitted = PurchaseModel.fit(TrainingSet.of(train_df, ROLES), settings)
    assert collect_sorted_tuples(
        fitted.score(unseen).select("probability").distinct()
    ) == [(float(label),)]


@BOTH_LEARNERS
def test_model_is_robust_to_outlier_that_overflows_variance(spark, unseen, settings):
    rows = [
        row | {"income": 1e300 if row["id"] == 0 else 1e4}
        for row in make_customers(400)
    ]
    fitted = PurchaseModel.fit(
        TrainingSet.of(create_df(spark, SCHEMA, rows), ROLES), settings
    )
    assert (
        pairwise_auc(fitted.score(unseen).select("prod_taken", "probability").collect())
        > 0.85
    )


def test_rejects_training_data_without_valid_labels_or_feature_values(spark):
    with pytest.raises(ValueError, match="no training row"):
        TrainingSet.of(
            create_df(spark, SCHEMA, [{"id": 1, "prod_taken": 2, "age": 30}]), ROLES
        )
    with pytest.raises(ValueError, match="No feature"):
        TrainingSet.of(create_df(spark, SCHEMA, [{"id": 1, "prod_taken": 1}]), ROLES)


def test_call_list_is_ordered_by_probability_then_customer_id(model, unseen):
    prospects_df = unseen.selectExpr(
        "id AS customer_id",
        "id AS row_no",
        "age div 20 * 20 AS age",
        "passport",
        "product",
    )
    rows = records(
        scoring.build_call_list(prospects_df.selectExpr("*", "1D AS income"), model)
    )
    rows.sort(key=lambda row: (-row["probability"], row["customer_id"]))
    assert [row["call_order"] for row in rows] == list(range(1, 303))


def test_what_if_flags_best_product_and_breaks_ties_by_input_order(train, unseen):
    roles = FeatureRoles(ROLES.numeric, ("product_pitched",))
    fitted = PurchaseModel.fit(
        TrainingSet.of(train.withColumnRenamed("product", "product_pitched"), roles),
        SHALLOW_FOREST_SETTINGS,
    )
    prospects_df = unseen.filter("passport = 0").selectExpr(
        "id AS customer_id", "id AS row_no", "*"
    )

    def count_best_products(products):
        offers = scoring.what_if_products(prospects_df, fitted, products).collect()
        return Counter(offer.product for offer in offers if offer.is_best)

    assert count_best_products(["Basic", "King"])["King"] > 0.9 * prospects_df.count()
    assert count_best_products(["Unknown B", "Unknown A"]) == {
        "Unknown B": prospects_df.count()
    }


def test_get_undecided_customers_uses_latest_record(spark):
    rows = [
        (1, 1, None, "x"),
        (1, 2, 1, "x"),
        (2, 3, 0, "x"),
        (2, 4, None, " Fe Male"),
        (2, 4, None, " Fe Male"),
    ]
    prospects_df = create_df(
        spark, "customer_id int, row_no int, prod_taken int, gender string", rows
    )
    assert collect_sorted_tuples(scoring.get_undecided_customers(prospects_df)) == [
        (2, 4, None, "Female")
    ]


def test_percent_text_matches_python_formatting(spark):
    ties = [n / 2000 for n in range(2001)]
    values = ties + [math.nextafter(p, 0.5) for p in ties] + [5e-324]
    formatted_df = scoring.with_priority(
        create_df(spark, "probability double", [(p,) for p in values])
    )
    assert dict(formatted_df.select("probability", "percent_text").collect()) == {
        p: format(p, ".1%") for p in values
    }
