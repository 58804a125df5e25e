"""Train a separate model for each CSV file, using that file's inferred schema."""

from __future__ import annotations

from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession

from leadlens.forest.examples import TrainingSet
from leadlens.forest.settings import PRODUCTION, ForestSettings
from leadlens.functions.scores import METRICS
from leadlens.functions.sql import literal, aliased_columns
from leadlens.functions.text import na_to_null
from leadlens.jobs.prepare import SPLITS
from leadlens.jobs.prepare_files import prepare_files
from leadlens.models.inspection import holdout_scores
from leadlens.models.purchase_model import PurchaseModel
from leadlens.models.store import publish_model
from leadlens.operators import parsing
from leadlens.operators.encoding import (
    FeatureEncoder,
    TextFeatureStats,
    select_features,
)
from leadlens.operators.evaluation import score_metrics
from leadlens.operators.weighting import ClassBalance
from leadlens.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    temporary_folder,
)
from leadlens.schema import CSV_SPEC, FEATURE_FIELDS, LABEL, SEED, TableSpec
from leadlens.sources.deliveries import read_deliveries
from leadlens.sources.tables import (
    HYPERPARAMETERS_DDL,
    create_summary_df,
    write_report,
    write_table,
)

# High enough to keep the cores busy, and low enough for the concurrent models to fit in memory.
_MAX_CONCURRENT_FILES = 6

_STANDARD_NAMES = {field.csv_name: field.name for field in FEATURE_FIELDS}
_SQL_TYPES = {
    "integer": "double",
    "float": "double",
    "boolean": "boolean",
    "text": "string",
}
_METRIC_NAMES = (*METRICS, "roc_auc")
_SUMMARY_COLUMNS = (
    "file_id string, trained boolean, refusal string, model_store string, model_version int, "
    f"numeric_features array<string>, text_features array<string>, {HYPERPARAMETERS_DDL}, "
    f"training_rows bigint, testing_rows bigint, {', '.join(f'{name} double' for name in _METRIC_NAMES)}"
)


def train_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    spec: TableSpec = CSV_SPEC,
    settings: ForestSettings = PRODUCTION,
    seed: int = SEED,
) -> DataFrame:
    """Prepare each file under `input_path`, train and evaluate a model on it, and return the summary.

    Under `output`, this writes `prepared` (the CSV splits and the quarantine), a model store per file
    in `models`, and `summary`: a JSON record per file with its current model, settings, features, row
    counts and test metrics. A file needs at least one feature, two buyers and two non-buyers;
    otherwise it is skipped and its record gives the reason.
    """
    file_summaries = prepare_files(
        spark, input_path, f"{output}/prepared", spec, seed, binary_label=True
    ).collect()
    skip_reasons = {
        file.file_id: reason
        for file in file_summaries
        if (reason := _get_skip_reason(file))
    }
    results = [
        {"file_id": file_id, "trained": False, "refusal": reason}
        for file_id, reason in skip_reasons.items()
    ]
    if trainable_files := [
        file for file in file_summaries if file.file_id not in skip_reasons
    ]:
        with temporary_folder(spark, "split-records") as folder:
            records, columns = _read_splits(spark, f"{output}/prepared", folder)
            train = partial(
                _train_file, records, f"{output}/models", spec.label, settings, seed
            )
            tasks = (
                partial(train, file, columns[file.file_id]) for file in trainable_files
            )
            results += run_concurrently(spark, *tasks, at_once=_MAX_CONCURRENT_FILES)
    return write_report(
        create_summary_df(spark, results, _SUMMARY_COLUMNS), f"{output}/summary"
    )


def _get_skip_reason(file: Row) -> str | None:
    """Return the reason to skip a file based on its preparation summary, or None if it is trainable."""
    if not file.prepared:
        return "no_label_column"
    label_counts = (file.train_labels or {}, file.test_labels or {})
    if (
        min(
            sum(counts.get(label, 0) for counts in label_counts) for label in ("0", "1")
        )
        < 2
    ):
        return "too_few_of_a_class"
    return "no_feature" if file.clean_shape[1] < 2 else None


def _read_splits(
    spark: SparkSession, prepared_path: str, folder: str
) -> tuple[DataFrame, dict[str, list[Row]]]:
    """Parse both splits once into a table partitioned by file_id; return it with each file's inferred schema."""
    train, test = map_concurrently(
        spark, lambda split: read_deliveries(spark, f"{prepared_path}/{split}"), SPLITS
    )
    headers = materialize(parsing.parse_headers(train.headers))
    lines = train.lines.selectExpr("*", "false AS held_out").union(
        test.lines.selectExpr("*", "true AS held_out")
    )
    parsed = parsing.classify_lines(lines, headers).select(
        "held_out", "fields", "file_id"
    )
    records = write_table(parsed, f"{folder}/records", partition_by="file_id")
    schema_aggs = aliased_columns(
        columns=parsing.collect_in_header_order("struct(column_name, inferred_type)")
    )
    return records, dict(
        parsing.profile_columns(records, headers)
        .groupBy("file_id")
        .agg(*schema_aggs)
        .collect()
    )


def _train_file(
    records: DataFrame,
    stores: str,
    label: str,
    settings: ForestSettings,
    seed: int,
    file: Row,
    columns: list[Row],
) -> dict[str, Any]:
    """Fit, evaluate and publish the model for one file.

    Source column names may differ only in case, which Spark cannot distinguish. The model therefore uses
    table names for standard features and positional names for the rest, as recorded in `input_columns`.
    """
    aliases = {
        name: _STANDARD_NAMES.get(name, f"extra_{i}")
        for i, (name, _) in enumerate(columns)
        if name != label
    }
    casts = {
        aliases.get(
            name, LABEL
        ): f"CAST({na_to_null(f'fields[{i}]')} AS {_SQL_TYPES[dtype]})"
        for i, (name, dtype) in enumerate(columns)
    }
    file_records = records.filter(f"file_id = {literal(file.file_id)}")
    train, test = (
        file_records.filter(cond).select(*aliased_columns(**casts))
        for cond in ("NOT held_out", "held_out")
    )

    encoder = FeatureEncoder.fit(train, select_features(train, exclude=[LABEL]))
    if not encoder.width:
        # Only test rows have feature values. Fall back to one constant feature, so all rows get the same score.
        encoder = FeatureEncoder(
            texts=[TextFeatureStats(next(iter(aliases.values())), "", 1, [""])]
        )
    balance = ClassBalance(file.train_labels["0"], file.train_labels["1"])
    model = PurchaseModel.fit(
        TrainingSet(train, LABEL, encoder, balance), settings, seed
    )

    scores = holdout_scores(model, test)
    model.release()
    metrics_row = score_metrics(scores).first()
    metrics = {name: metrics_row[name] for name in _METRIC_NAMES}
    model = model.annotated(
        file_id=file.file_id,
        input_columns=aliases,
        numeric_features=[
            name for name, dtype in columns if name != label and dtype != "text"
        ],
        text_features=[name for name, dtype in columns if dtype == "text"],
        testing_rows=metrics_row.row_count,
        metrics=metrics,
    )
    store = f"{stores}/file_id={quote(file.file_id, safe='')}"
    publish_info = {
        "trained": True,
        "model_store": store,
        "model_version": publish_model(file_records.sparkSession, model, store),
    }
    return model.metadata | model.metadata["settings"] | metrics | publish_info
