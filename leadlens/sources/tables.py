"""Schemas for the standard Parquet tables, and generic table readers and writers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlens.schema import FEATURE_FIELDS
from leadlens.sources import files
from leadlens.sources.keyed import Manifest

FEATURES_DDL = ", ".join(f"{f.name} {f.dtype}" for f in FEATURE_FIELDS)
HYPERPARAMETERS_DDL = (
    "n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int, "
    "max_features string"
)
LEAD_DDL = f"lead_id bigint, prod_taken int, {FEATURES_DDL}"
ANSWERS_DDL = "answers array<struct<field_name: string, field_text: string>>"

SCHEMAS = {
    "prospects": (
        f"row_no bigint, customer_id bigint, prod_taken int, {FEATURES_DDL}, "
        "campaign string, referral_code string, newsletter int"
    ),
    "csv_files": "file_id bigint, file_name string, header_text string",
    "csv_lines": "line_id bigint, file_id bigint, line_text string",
    "train_leads": LEAD_DDL,
    "test_leads": LEAD_DDL,
    "score_requests": (
        "request_id bigint, customer_id bigint, submitted_at timestamp_ntz, "
        f"received_at timestamp_ntz, {FEATURES_DDL}"
    ),
    "form_posts": f"post_id bigint, received_at timestamp_ntz, {ANSWERS_DDL}",
    "form_fields": (
        "column_name string, field_name string, min_value double, max_value double, "
        "allowed_numbers array<double>, allowed_texts array<string>, default_text string"
    ),
    "model_runs": f"run_id bigint, finished_at timestamp_ntz, {HYPERPARAMETERS_DDL}",
    "holdout_scores": (
        "score_id bigint, run_id bigint, customer_id bigint, prod_taken int, probability double"
    ),
    "search_candidates": f"candidate_id bigint, search_id bigint, {HYPERPARAMETERS_DDL}",
    "fold_scores": (
        "fit_id bigint, candidate_id bigint, fold_no int, train_f1 double, valid_f1 double, "
        "fit_seconds double, score_seconds double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table. The explicit schema avoids a schema inference job over the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table with its stored schema. A streaming keyed table returns one row per key."""
    files.require_path_exists(spark, path, "table")
    manifest = Manifest.latest(spark, path)
    return manifest.read(spark, path) if manifest else spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    files.safe_overwrite_writer(df, path).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the report at `path` in JSON Lines format and read it back."""
    files.safe_overwrite_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from summary rows, ignoring keys that are not in the schema."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
