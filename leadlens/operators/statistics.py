"""Value counts and quantile sketches for multiple columns in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadlens.functions.numbers import finite_or_null
from leadlens.functions.sql import literal, aliased_columns, quoted, stack_expr


def value_counts(
    df: DataFrame, exprs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each value, including null, for named expressions of the same type.

    Returns the `by` columns, column_name, value and row_count.
    """
    # Identify columns by index, which is cheaper to hash and shuffle than the name.
    unpivot_expr = stack_expr(
        {i: [expr] for i, expr in enumerate(exprs.values())}, "column_no", "value"
    )
    counts = (
        df.selectExpr(*by, unpivot_expr)
        .groupBy(*by, "column_no", "value")
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return counts.selectExpr(
        *by, f"{literal(list(exprs))}[column_no] AS column_name", "value", "row_count"
    )


def text_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `value_counts` for the given text columns."""
    return value_counts(df, {name: quoted(name) for name in columns}, by)


def text_statistics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `text_counts` into row_count, mode, categories and category_bytes per group and column.

    The mode is the most frequent non-null value, with ties going to the smallest value.
    """
    return counts.groupBy(*by, "column_name").agg(
        *aliased_columns(
            row_count="sum(row_count)",
            mode="min(IF(value IS NULL, NULL, struct(-row_count AS rarity, value))).value",
            categories="count(value)",
            category_bytes="sum(octet_length(value))",
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles of each column's finite values in a single pass.

    Returns column_name, percent, value_count and estimate. Each estimate is an observed value
    with a rank error of at most value_count / accuracy.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = df.selectExpr(
        *(f"{finite_or_null(quoted(c))} AS v{i}" for i, c in enumerate(columns))
    ).selectExpr(
        *(f"count(v{i}) AS n{i}" for i in range(len(columns))),
        *(
            f"percentile_approx(v{i}, array({fractions}), {accuracy}) AS q{i}"
            for i in range(len(columns))
        ),
    )
    aliases_by_column = {name: [f"n{i}", f"q{i}"] for i, name in enumerate(columns)}
    return (
        sketches.selectExpr(
            stack_expr(aliases_by_column, "column_name", "value_count", "estimates")
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (i, percent)",
        )
        .selectExpr("column_name", "percent", "value_count", "estimates[i] AS estimate")
    )
