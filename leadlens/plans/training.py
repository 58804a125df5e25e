"""Queries that train, tune and inspect purchase models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.forest.examples import TrainingSet, filter_labelled_rows
from leadlens.forest.settings import PRODUCTION, sample_candidates
from leadlens.functions.scores import prediction
from leadlens.jobs.retrain import Retraining
from leadlens.jobs.train import train_model, train_next_run
from leadlens.models import inspection, tuning, validation
from leadlens.models.purchase_model import PurchaseModel
from leadlens.models.store import history_folder, load_model, publish_model
from leadlens.operators.encoding import STANDARD_ROLES
from leadlens.plans.evaluation import run_overview
from leadlens.plans.inputs import fit_compact_model
from leadlens.runtime import run_concurrently, new_scratch_path
from leadlens.schema import FEATURES, LABEL, PITCH_FEATURES, PRE_CONTACT_FEATURES
from leadlens.sources.csv import write_csv
from leadlens.sources.tables import (
    LEAD_DDL,
    HYPERPARAMETERS_DDL,
    load_table,
    create_summary_df,
    table_path,
    write_table,
)

_PREDICTION = f"{prediction('probability')} AS prediction"
_LEADS_AS_CSV = {"row_id": "lead_id", "schema": LEAD_DDL, "multi_line": True}


def _load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "train_leads")


def _load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "test_leads")


def _export_splits(spark: SparkSession, data_dir: str, folder: str) -> tuple[str, str]:
    """Write the train and test splits as CSV under `folder` and return their paths."""
    train_path = f"{folder}/train"
    test_path = f"{folder}/test"
    run_concurrently(
        spark,
        lambda: write_csv(_load_train(spark, data_dir), train_path),
        lambda: write_csv(_load_test(spark, data_dir), test_path),
    )
    return train_path, test_path


def _publish_and_reload(
    spark: SparkSession, model: PurchaseModel, store: str | None
) -> PurchaseModel:
    """Publish `model` as the store's current model and reload it from storage."""
    store = store or new_scratch_path(spark, "models")
    publish_model(spark, model, store)
    return load_model(spark, store)


def _fit_model_with_test_count(spark: SparkSession, data_dir: str) -> PurchaseModel:
    model, test_row_count = run_concurrently(
        spark,
        lambda: fit_compact_model(spark, data_dir),
        filter_labelled_rows(_load_test(spark, data_dir)).count,
    )
    return model.annotated(testing_rows=test_row_count)


def _score_test_split(
    spark: SparkSession, data_dir: str, model: PurchaseModel
) -> DataFrame:
    return model.score(_load_test(spark, data_dir)).selectExpr(
        "lead_id", LABEL, "probability", _PREDICTION
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the production forest on the training split and score the test split."""
    model = PurchaseModel.fit(TrainingSet.of(_load_train(spark, data_dir)), PRODUCTION)
    return _score_test_split(spark, data_dir, model)


def model_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and reload a model, then use it to score the test split."""
    return _score_test_split(
        spark,
        data_dir,
        _publish_and_reload(spark, fit_compact_model(spark, data_dir), output),
    )


def model_store_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the test split before and after a round trip through the model store."""
    fitted_model = _fit_model_with_test_count(spark, data_dir)
    reloaded_model = _publish_and_reload(spark, fitted_model, output)
    scored_df = fitted_model.score(_load_test(spark, data_dir)).withColumnRenamed(
        "probability", "probability_before"
    )
    return reloaded_model.score(scored_df).selectExpr(
        "lead_id",
        LABEL,
        "probability_before",
        "probability AS probability_after",
        _PREDICTION,
    )


def model_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a stored model's metadata as one row: target, hyperparameters, features and row counts."""
    metadata = _publish_and_reload(
        spark, _fit_model_with_test_count(spark, data_dir), output
    ).metadata
    return create_summary_df(
        spark,
        [metadata | metadata["settings"]],
        f"target string, model_type string, {HYPERPARAMETERS_DDL}, numeric_features array<string>, "
        "text_features array<string>, training_rows bigint, testing_rows bigint",
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold score for every training row, for threshold selection."""
    folds = validation.make_folds(
        _load_train(spark, data_dir), STANDARD_ROLES, LABEL, "lead_id"
    )
    return validation.out_of_fold_scores(folds).selectExpr(
        "lead_id", LABEL, "fold_no", "probability", _PREDICTION
    )


def model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained with and without pitch features and class weighting."""
    feature_sets = {"all": FEATURES, "pre_contact": PRE_CONTACT_FEATURES}
    return inspection.compare_variants(
        TrainingSet.of(_load_train(spark, data_dir)),
        _load_test(spark, data_dir),
        feature_sets,
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance, measured on test ROC AUC."""
    model = fit_compact_model(spark, data_dir)
    return inspection.permutation_importance(
        model, _load_test(spark, data_dir), FEATURES, "lead_id"
    )


def random_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate twelve random candidates, write each fit's scores and timings, and return the scores."""
    trials = tuning.random_search(
        _load_train(spark, data_dir),
        STANDARD_ROLES,
        LABEL,
        "lead_id",
        sample_candidates(),
    )
    fits_df = write_table(
        tuning.fits_table(spark, trials),
        output or new_scratch_path(spark, "fold-scores"),
    )
    return fits_df.drop("fit_seconds", "score_seconds")


def halving_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune by successive halving: prune weak candidates on small samples and evaluate the rest on more rows."""
    return tuning.halving_search(
        _load_train(spark, data_dir),
        STANDARD_ROLES,
        LABEL,
        "lead_id",
        sample_candidates(),
    )


def grow_forest_until_stable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add trees until the validation score stops improving, publish the model and return its learning curve."""
    model, learning_curve_df = tuning.grow_until_stable(
        _load_train(spark, data_dir), STANDARD_ROLES, LABEL, "lead_id"
    )
    publish_model(spark, model, output or new_scratch_path(spark, "models"))
    return learning_curve_df


def train_tuned_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training job on both splits as CSV; return one row with the best hyperparameters and test metrics."""
    output_dir = output or new_scratch_path(spark, "training")
    train_path, test_path = _export_splits(spark, data_dir, output_dir)
    summary = train_model(
        spark,
        train_path,
        test_path,
        f"{output_dir}/reports",
        f"{output_dir}/models",
        **_LEADS_AS_CSV,
    )
    return create_summary_df(
        spark,
        [summary],
        f"{HYPERPARAMETERS_DDL}, best_cv_f1 double, training_rows bigint, testing_rows bigint, "
        "test_buyers bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "accuracy double, precision double, recall double, f1_score double, roc_auc double",
    )


def train_run_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log tuned runs with and without pitch features, then compare all runs using only the run history.

    `output` is a model store. Existing runs are preserved and the two new runs are appended.
    """
    store = output or new_scratch_path(spark, "models")
    train_path, test_path = _export_splits(
        spark, data_dir, new_scratch_path(spark, "splits")
    )
    for excluded_features in ((), PITCH_FEATURES):
        train_next_run(
            spark,
            train_path,
            test_path,
            store,
            exclude=excluded_features,
            **_LEADS_AS_CSV,
        )
    return run_overview(spark, history_folder(store))


def retrain_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register and prepare the raw table, train and publish a model, and return one summary row."""
    output_dir = output or new_scratch_path(spark, "retraining")
    stage_results = Retraining(
        spark,
        table_path(data_dir, "prospects"),
        f"{output_dir}/run",
        f"{output_dir}/models",
    ).run()
    return create_summary_df(
        spark,
        [
            {
                **stage_results["register"],
                **stage_results["train"],
                "raw_rows": stage_results["register"]["row_count"],
            }
        ],
        "raw_rows bigint, duplicate_rows bigint, training_rows bigint, testing_rows bigint, "
        "best_cv_f1 double, accuracy double, f1_score double, roc_auc double",
    )
