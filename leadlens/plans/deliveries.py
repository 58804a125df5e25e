"""Queries over the CSV files delivered by branches (csv_files and csv_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import with_sql_columns
from leadlens.jobs.load import load_records, load_sound_files
from leadlens.jobs.prepare_files import prepare_files
from leadlens.jobs.register import register_files
from leadlens.jobs.train_files import train_files
from leadlens.operators import parsing
from leadlens.runtime import new_scratch_path, spread
from leadlens.sources.deliveries import Deliveries, write_deliveries_in_order
from leadlens.sources.tables import load_table, write_table


def _load_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(
        load_table(spark, data_dir, "csv_files"),
        spread(load_table(spark, data_dir, "csv_lines")),
    )


def _load_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_headers(load_table(spark, data_dir, "csv_files"))


def _load_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.classify_lines(
        _load_deliveries(spark, data_dir).lines, _load_headers(spark, data_dir)
    )


def _column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.profile_columns(
        _load_classified_lines(spark, data_dir).filter(parsing.IS_RECORD),
        _load_headers(spark, data_dir),
    )


def _export_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Write the deliveries as CSV files, preserving line order, and return their directory."""
    export_dir = new_scratch_path(spark, "deliveries")
    tables = (load_table(spark, data_dir, name) for name in ("csv_files", "csv_lines"))
    write_deliveries_in_order(Deliveries(*tables), export_dir)
    return export_dir


def register_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each file's required columns and report its shape, duplicates, labels and missing values."""
    summary = register_files(
        spark,
        _export_deliveries(spark, data_dir),
        output or new_scratch_path(spark, "registered"),
    )
    return with_sql_columns(summary, {"file_id": "bigint(file_id)"})


def prepare_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and split each file into train and test CSVs; report dropped and retained rows and columns."""
    summary = prepare_files(
        spark,
        _export_deliveries(spark, data_dir),
        output or new_scratch_path(spark, "prepared"),
    )
    return summary.selectExpr(
        "bigint(file_id) AS file_id",
        "prepared",
        "raw_shape[0] AS raw_rows",
        "duplicate_rows",
        "clean_shape[0] AS clean_rows",
        "int(clean_shape[1]) AS clean_columns",
        "array_join(removed_identifiers, ',') AS removed_identifiers",
        "array_join(constant_columns, ',') AS constant_columns",
        "train_shape[0] AS train_rows",
        "test_shape[0] AS test_rows",
    )


def train_branch_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, evaluate and save one model per file, using that file's inferred schema."""
    summary = train_files(
        spark,
        _export_deliveries(spark, data_dir),
        output or new_scratch_path(spark, "branch-models"),
    )
    return summary.selectExpr(
        "bigint(file_id) AS file_id",
        "trained",
        "array_join(numeric_features, ',') AS numeric_features",
        "array_join(text_features, ',') AS text_features",
        "training_rows",
        "testing_rows",
        "f1_score",
        "roc_auc",
    )


def strict_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union valid files into one table by column name; reject invalid files entirely and report where they fail."""
    summary = load_sound_files(
        spark,
        _export_deliveries(spark, data_dir),
        output or new_scratch_path(spark, "loaded"),
    )
    return with_sql_columns(summary, {"file_id": "bigint(file_id)"})


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the records of all files to a single typed table, regardless of header differences."""
    return load_records(
        _load_deliveries(spark, data_dir), output or new_scratch_path(spark, "records")
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that cannot be loaded or have invalid numeric values, recording the reason."""
    return write_table(
        parsing.find_invalid_lines(_load_classified_lines(spark, data_dir)),
        output or new_scratch_path(spark, "quarantine"),
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values and assign its role in training."""
    return parsing.infer_column_roles(_column_profile(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each file's columns by missing value count, highest first."""
    return parsing.rank_columns_by_missing(_column_profile(spark, data_dir))


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's raw name, trimmed name and non-missing value count."""
    raw_columns = _load_headers(spark, data_dir).selectExpr(
        "file_id", "posexplode(raw_names) AS (column_no, raw_name)"
    )
    return raw_columns.join(
        _column_profile(spark, data_dir), ["file_id", "column_no"]
    ).selectExpr(
        "file_id",
        "column_no",
        "raw_name",
        "column_name",
        "records - missing_count AS value_count",
    )
