"""Profile a customer table: shape, duplicates, missing values, labels, category spellings and segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    is_in,
    quoted,
    stack_expr,
)
from leadlens.functions.text import replace_synonyms, strip_whitespace
from leadlens.operators.cleaning import (
    columns_of_type,
    deduplicate_with_counts,
    is_constant,
    nan_to_null,
)
from leadlens.operators.statistics import text_counts, value_counts
from leadlens.runtime import materialize
from leadlens.schema import SchemaError
from leadlens.sources.tables import create_summary_df

MAX_CLASSES = 1000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with row_count and column_count."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row with row_count and duplicate_rows, which excludes first occurrences."""
    return deduplicate_with_counts(df, "_copies").selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )


def label_counts(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count per class in descending order. Unlabeled rows are counted under 'missing'.

    Raises `SchemaError` if there are more than MAX_CLASSES classes. Such high cardinality means
    the column is not a label, for example because columns have shifted.
    """
    counts_df = (
        nan_to_null(df.selectExpr(f"{quoted(label_col)} AS label"))
        .groupBy("label")
        .count()
    )
    class_counts = counts_df.selectExpr(
        "coalesce(string(label), 'missing')", "count"
    ).take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise SchemaError(
            f"{label_col} has more than {MAX_CLASSES} different values, so it is no label."
        )
    return dict(sorted(class_counts, key=lambda row: (-row[1], row[0])))


def missing_counts(df: DataFrame) -> DataFrame:
    """Return (column_name, missing_count) for each column that contains null or NaN values."""
    count_exprs = [
        f"count_if({quoted(name)} IS NULL) AS c{i}" for i, name in enumerate(df.columns)
    ]
    aliases_by_column = {name: [f"c{i}"] for i, name in enumerate(df.columns)}
    counts_df = nan_to_null(df).selectExpr(*count_exprs)
    return counts_df.selectExpr(
        stack_expr(aliases_by_column, "column_name", "missing_count")
    ).filter("missing_count > 0")


def class_distribution(
    df: DataFrame, label_col: str, row_key: str, customer_col: str
) -> DataFrame:
    """Return row_count, distinct_rows, customers and share of all rows per label, including null.

    Rows with the same `row_key` are exact duplicates, so only three columns are read.
    """
    row_counts_df = df.groupBy(label_col, customer_col, row_key).agg(
        *aliased_columns(copies="count(*)")
    )
    customer_counts_df = row_counts_df.groupBy(label_col, customer_col).agg(
        *aliased_columns(copies="sum(copies)", versions="count(*)")
    )
    class_counts_df = customer_counts_df.groupBy(label_col).agg(
        *aliased_columns(
            row_count="sum(copies)", distinct_rows="sum(versions)", customers="count(*)"
        )
    )
    return class_counts_df.withColumn(
        "share", F.col("row_count") / df.selectExpr("count(*)").scalar()
    )


def _normalize_floats(df: DataFrame) -> DataFrame:
    """Convert NaN to null and -0.0 to 0.0 (by adding zero) so equal values have the same binary representation."""
    float_columns = columns_of_type(df, "float", "double")
    return with_sql_columns(
        nan_to_null(df), {name: f"{quoted(name)} + 0D" for name in float_columns}
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return missing_count and exact distinct_values (counting null) per column, even for empty input."""
    counts_df = value_counts(
        _normalize_floats(df), {c: f"string({quoted(c)})" for c in df.columns}
    )
    columns_df = create_summary_df(
        df.sparkSession, [{"column_name": c} for c in df.columns], "column_name string"
    )
    return (
        counts_df.unionByName(columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                missing_count="coalesce(sum(IF(value IS NULL, row_count, 0)), 0)",
                distinct_values="count(row_count)",
            )
        )
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Profile every column in a single pass that shuffles only sketches.

    row_count, missing_count and is_constant are exact; distinct_estimate uses HyperLogLog.
    """
    agg_exprs = ["count(*) AS row_count"]
    aliases_by_column = {}
    for i, name in enumerate(df.columns):
        column_expr = quoted(name)
        hash_expr = f"IF({column_expr} IS NULL, NULL, xxhash64({column_expr}))"
        agg_exprs += [
            f"count(*) - count({column_expr}) AS missing{i}",
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS})) AS distinct{i}",
            f"{is_constant(column_expr)} AS constant{i}",
        ]
        aliases_by_column[name] = [
            "row_count",
            f"missing{i}",
            f"distinct{i}",
            f"constant{i}",
        ]
    return (
        _normalize_floats(df)
        .selectExpr(*agg_exprs)
        .selectExpr(
            stack_expr(
                aliases_by_column,
                "column_name",
                "row_count",
                "missing_count",
                "distinct_estimate",
                "is_constant",
            )
        )
    )


def category_spellings(
    df: DataFrame,
    allowed_values: Mapping[str, Sequence[str] | None],
    synonyms: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Report each raw category's trimmed and recoded value, and whether that value is a valid form option.

    `allowed_values` maps each text column to its form options, or to None if any value is allowed.
    """

    def build_case_expr(exprs_by_column: Mapping[str, str]) -> str:
        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN {expr}"
            for name, expr in exprs_by_column.items()
        )
        return f"CASE column_name {when_clauses} END"

    recode_exprs = {
        name: replace_synonyms("bare", synonyms.get(name, {}))
        for name in allowed_values
    }
    is_allowed_exprs = {
        name: "true" if choices is None else is_in("clean_value", choices)
        for name, choices in allowed_values.items()
    }
    return (
        text_counts(df, list(allowed_values))
        .filter("value IS NOT NULL")
        .selectExpr("*", f"{strip_whitespace('value')} AS bare")
        .selectExpr("*", f"{build_case_expr(recode_exprs)} AS clean_value")
        .selectExpr(
            "column_name",
            "value AS raw_value",
            "clean_value",
            "bare != value AS trimmed",
            "clean_value != bare AS recoded",
            f"{build_case_expr(is_allowed_exprs)} AS on_form",
            "row_count",
        )
    )


def explode_segments(columns: Sequence[str]) -> str:
    """Return a SQL generator that unpivots `columns` into (column_name, segment), casting values to string."""
    return stack_expr(
        {name: [f"string({quoted(name)})"] for name in columns},
        "column_name",
        "segment",
    )


def conversion_by_segment(
    df: DataFrame, label_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return row_count, buyers, purchase_rate and lift over the overall rate for each column and value."""
    segments_df = df.selectExpr(
        f"{quoted(label_col)} = 1 AS bought", explode_segments(columns)
    )
    counts_df = materialize(
        segments_df.groupBy("column_name", "segment").agg(
            *aliased_columns(row_count="count(*)", buyers="count_if(bought)")
        )
    )
    overall_rate = counts_df.selectExpr("sum(buyers) / sum(row_count)").scalar()
    rates_df = counts_df.selectExpr("*", "buyers / row_count AS purchase_rate")
    return rates_df.withColumn("lift", F.try_divide("purchase_rate", overall_rate))
