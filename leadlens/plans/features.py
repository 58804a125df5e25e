"""Feature engineering queries over the training job's inputs (train_leads and test_leads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import encoding, imputation, splitting, statistics, weighting
from leadlens.operators.encoding import STANDARD_ROLES, FeatureEncoder, FeatureRoles
from leadlens.runtime import new_scratch_path, spread
from leadlens.schema import FOLDS, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from leadlens.sources.tables import load_table, write_table

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)


def _load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "train_leads")


def _load_train_and_test(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    train_df, test_df = (
        load_table(spark, data_dir, f"{split}_leads").selectExpr(
            f"'{split}' AS split", *columns
        )
        for split in ("train", "test")
    )
    return train_df.unionByName(test_df)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lead_id, the label, numeric features (as doubles) and text features from the training set."""
    train_df = _load_train(spark, data_dir)
    roles = encoding.select_features(train_df, exclude=["lead_id", LABEL])
    numeric_exprs = (f"double({name}) AS {name}" for name in roles.numeric)
    return train_df.selectExpr(
        "lead_id", f"{LABEL} AS label", *numeric_exprs, *roles.text
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of three stratified folds, without random shuffling."""
    return splitting.stratified_folds(
        _load_train(spark, data_dir).select("lead_id", LABEL), LABEL, "lead_id"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training sample weights that give every class the same total weight."""
    weighted_df = weighting.balanced_weights(_load_train(spark, data_dir), LABEL)
    return weighted_df.select("lead_id", LABEL, "weight")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in both splits with the training median."""
    leads_df = _load_train_and_test(spark, data_dir, "lead_id", *NUMERIC_FEATURES)
    return imputation.impute_median(
        leads_df, _load_train(spark, data_dir), NUMERIC_FEATURES
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the numeric features in both splits using training statistics."""
    leads_df = _load_train_and_test(spark, data_dir, "lead_id", *NUMERIC_FEATURES)
    return imputation.standard_scale(
        leads_df, _load_train(spark, data_dir), NUMERIC_FEATURES
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing text features in both splits with the training mode."""
    leads_df = _load_train_and_test(spark, data_dir, "lead_id", *TEXT_FEATURES)
    return imputation.impute_mode(leads_df, _load_train(spark, data_dir), TEXT_FEATURES)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's text features with the training categories and return the active indices."""
    encoder = FeatureEncoder.fit(
        _load_train(spark, data_dir), FeatureRoles((), TEXT_FEATURES)
    )
    encoded_df = encoder.encode(
        load_table(spark, data_dir, "score_requests").select(
            "request_id", *TEXT_FEATURES
        )
    )
    indices_df = encoded_df.selectExpr(
        "request_id", f"{encoder.hot_slots()} AS hot_slots"
    ).distinct()
    return indices_df.selectExpr("request_id", f"{encoder.width} AS width", "hot_slots")


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labelled feature vectors for both splits and return their values in long format."""
    encoder = FeatureEncoder.fit(_load_train(spark, data_dir), STANDARD_ROLES)
    leads_df = _load_train_and_test(spark, data_dir, "*")
    vectors_df = encoder.vectorize(encoder.encode(spread(leads_df))).select(
        "split", "lead_id", LABEL, "features"
    )
    write_table(vectors_df, output or new_scratch_path(spark, "feature-vectors"))
    return encoder.slot_values(encoder.encode(leads_df), ["split", "lead_id"])


def fold_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation values, scaling statistics and category counts with each fold held out."""
    folds_df = splitting.stratified_folds(
        _load_train(spark, data_dir), LABEL, "lead_id"
    )
    return imputation.fold_feature_stats(folds_df, STANDARD_ROLES, FOLDS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, quartiles and tail percentiles of each numeric training feature."""
    return statistics.approx_quantiles(
        _load_train(spark, data_dir), NUMERIC_FEATURES, QUANTILE_PERCENTS
    )
