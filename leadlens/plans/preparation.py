"""Queries that profile, clean and split the raw customer table (prospects)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.scores import outcome_text, yes_or_no
from leadlens.functions.sql import literal, aliased_columns
from leadlens.jobs import prepare, register
from leadlens.operators import cleaning, profiling, splitting
from leadlens.plans.inputs import load_form
from leadlens.runtime import materialize, new_scratch_path, spread
from leadlens.schema import FEATURES, LABEL, TABLE_SPEC, TEXT_FEATURES
from leadlens.sources.csv import read_csv, write_csv
from leadlens.sources.tables import load_table, create_summary_df, table_path

SEGMENT_COLUMNS = (*TEXT_FEATURES, "city_tier", "passport", "own_car")


def _load_prospects(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load all columns, or only `columns` plus row_no, which is enough to identify duplicates."""
    prospects_df = load_table(spark, data_dir, "prospects")
    return prospects_df.selectExpr("row_no", *columns) if columns else prospects_df


def register_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and write the table, then summarise its shape, extra columns, duplicates and missing values."""
    output_dir = output or new_scratch_path(spark, "registered")
    summary = register.register_table(
        spark, table_path(data_dir, "prospects"), output_dir
    )
    row = summary | {
        "unexpected_columns": ",".join(summary["unexpected_columns"]),
        "missing_cells": sum(summary["missing_values"].values()),
    }
    base_schema = "row_count bigint, column_count int, unexpected_columns string, duplicate_rows bigint"
    return create_summary_df(spark, [row], f"{base_schema}, missing_cells bigint")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profiling.table_shape(_load_prospects(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and exact duplicates."""
    return profiling.duplicate_count(_load_prospects(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the purchase label, including unlabelled rows."""
    return profiling.class_distribution(
        _load_prospects(spark, data_dir), LABEL, "row_no", "customer_id"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table in one pass: missing values, approximate distinct counts and constant columns."""
    return profiling.approx_column_profile(_load_prospects(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return cleaning.deduplicate_with_counts(_load_prospects(spark, data_dir))


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the row_no and customer_id columns."""
    return cleaning.drop_identifiers(_load_prospects(spark, data_dir))


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing label."""
    return cleaning.drop_unlabeled(_load_prospects(spark, data_dir), LABEL)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert NaN to null and drop constant columns other than the label."""
    return cleaning.drop_constant_columns(
        cleaning.nan_to_null(_load_prospects(spark, data_dir)), keep=[LABEL]
    )


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the text features."""
    return cleaning.trim_strings(_load_prospects(spark, data_dir, *TEXT_FEATURES))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map gender and marital status synonyms to their canonical values by exact match."""
    return cleaning.recode_values(
        _load_prospects(spark, data_dir, *TABLE_SPEC.synonyms), TABLE_SPEC.synonyms
    )


def clean_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned, labelled rows used for training and return them with their row_no."""
    output_dir = output or new_scratch_path(spark, "cleaned")
    cleaned_df = prepare.clean_table(
        spark, table_path(data_dir, "prospects"), output_dir
    )
    return cleaned_df.selectExpr("row_no", LABEL, *FEATURES)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and exact distinct counts per cleaned column, flagging those that preparation drops."""
    cleaned_df = cleaning.drop_identifiers(
        cleaning.clean_rows(_load_prospects(spark, data_dir))
    )
    dropped_expr = (
        f"distinct_values <= 1 AND column_name != {literal(LABEL)} AS dropped"
    )
    return profiling.column_profile(cleaned_df).selectExpr("*", dropped_expr)


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category value to its cleaned value and flag whether the form allows the result."""
    form = load_form(spark, data_dir)
    text_features_df = _load_prospects(spark, data_dir, *TEXT_FEATURES).distinct()
    return profiling.category_spellings(
        text_features_df, form.offered_texts(), TABLE_SPEC.synonyms
    )


def conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase rate and lift for each customer segment in the cleaned table."""
    cleaned_df = cleaning.clean_rows(
        _load_prospects(spark, data_dir, LABEL, *SEGMENT_COLUMNS)
    )
    return profiling.conversion_by_segment(cleaned_df, LABEL, SEGMENT_COLUMNS)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct row's 0/1 flags into display labels for sales staff."""
    codes_df = _load_prospects(
        spark, data_dir, "customer_id", "passport", "own_car", LABEL
    ).distinct()
    display_columns = aliased_columns(
        has_passport=yes_or_no("passport"),
        owns_car=yes_or_no("own_car"),
        outcome=outcome_text(LABEL),
    )
    return codes_df.select("row_no", "customer_id", *display_columns)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the distinct labelled rows 80/20 into train and test, with exact stratification."""
    labelled_df = cleaning.drop_unlabeled(
        _load_prospects(spark, data_dir, LABEL), LABEL
    ).distinct()
    return splitting.stratified_split(materialize(labelled_df), LABEL, ["row_no"])


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the distinct labelled rows by customer_id, so a customer's assignment never changes."""
    labelled_df = cleaning.drop_unlabeled(
        _load_prospects(spark, data_dir, "customer_id", LABEL), LABEL
    )
    return splitting.stable_split(labelled_df.distinct(), "customer_id")


def preparation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers and non-buyers in the train and test splits after cleaning."""
    return (
        stratified_split(spark, data_dir)
        .groupBy("split", LABEL)
        .agg(*aliased_columns(row_count="count(*)"))
    )


def prepare_train_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preparation job and return a one-row summary of the data dropped and written."""
    output_dir = output or new_scratch_path(spark, "prepared")
    summary = prepare.prepare_table(
        spark, table_path(data_dir, "prospects"), output_dir
    )
    row = summary | {"constant_columns": ",".join(sorted(summary["constant_columns"]))}
    for stage in ("raw", "clean", *prepare.SPLITS):
        row[f"{stage}_rows"], row[f"{stage}_columns"] = summary[f"{stage}_shape"]
    for split in prepare.SPLITS:
        row[f"{split}_buyers"] = summary["label_counts"][split].get("1", 0)
    return create_summary_df(
        spark,
        [row],
        "raw_rows bigint, raw_columns int, duplicate_rows bigint, unlabeled_rows bigint, "
        "clean_rows bigint, clean_columns int, constant_columns string, "
        "train_rows bigint, test_rows bigint, train_buyers bigint, test_buyers bigint",
    )


def _write_and_read_csv(df: DataFrame, output: str | None) -> DataFrame:
    output_dir = output or new_scratch_path(df.sparkSession, "handover")
    write_csv(df, output_dir)
    return read_csv(df.sparkSession, output_dir, df.schema, multi_line=True)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw table to CSV with a header and read it back."""
    return _write_and_read_csv(spread(_load_prospects(spark, data_dir)), output)


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the cleaned training input through CSV. Strings trimmed to an NA token become null."""
    return _write_and_read_csv(
        cleaning.clean_rows(_load_prospects(spark, data_dir, LABEL, *FEATURES)), output
    )
