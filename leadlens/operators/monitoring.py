"""Data drift and conversion monitoring for live scoring requests.

Requests with the same request_id are exact duplicates, so each function deduplicates on only
the columns it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlens.functions.numbers import finite_or_null
from leadlens.functions.sql import (
    with_sql_columns,
    column_list,
    literal,
    aliased_columns,
    quoted,
    stack_expr,
)
from leadlens.operators.distributions import compute_numeric_distributions
from leadlens.operators.encoding import CATEGORIES_COL, FeatureEncoder, FeatureRoles
from leadlens.operators.joins import lookup_join
from leadlens.operators.statistics import text_counts
from leadlens.runtime import run_concurrently, materialize, materialize_with_metrics

_MONTH = "trunc(date(received_at), 'month') AS month"
_MONTH_TEXT = "left(string(month), 7) AS month"

_DRIFT_BINS = 10
_MISSING_BIN = -2

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = "0.0001D"


def unseen_categories(
    train_df: DataFrame, requests_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return request and customer counts, first_day and last_day for categories not seen in training."""
    unpivot_expr = stack_expr(
        {name: [quoted(name)] for name in columns}, "column_name", "value"
    )
    values_df = requests_df.selectExpr(
        "request_id", "customer_id", "date(received_at) AS day", unpivot_expr
    )
    train_categories_df = text_counts(train_df, columns).drop("row_count")
    return (
        lookup_join(
            values_df.filter("value IS NOT NULL"),
            train_categories_df,
            ["column_name", "value"],
            "anti",
        )
        .withColumnRenamed("value", "category")
        .distinct()
        .groupBy("column_name", "category")
        .agg(
            *aliased_columns(
                requests="count(*)",
                customers="count(DISTINCT customer_id)",
                first_day="min(day)",
                last_day="max(day)",
            )
        )
    )


def _encode_as_numeric(
    df: DataFrame, encoder: FeatureEncoder, roles: FeatureRoles
) -> DataFrame:
    """Encode every feature as a finite number or null, mapping text to its category index."""
    category_exprs = {
        stats.name: f"{CATEGORIES_COL}[{i}]" for i, stats in enumerate(encoder.texts)
    }
    exprs = {name: finite_or_null(quoted(name)) for name in roles.numeric}
    exprs |= {
        name: f"IF({quoted(name)} IS NULL, NULL, {category_exprs.get(name, -1)})"
        for name in roles.text
    }
    return with_sql_columns(encoder.encode(df), exprs)


def _bin_counts(
    df: DataFrame,
    roles: FeatureRoles,
    deciles: Sequence[Sequence[float]],
    *group_keys: str,
) -> DataFrame:
    """Count rows per `group_keys`, column_no and bin.

    `df` is the output of `_encode_as_numeric`. `deciles` holds the bin edges of each numeric feature.
    """
    features_expr = f"array({column_list(roles.numeric + roles.text)})"
    values_df = df.selectExpr(
        *group_keys, f"posexplode_outer({features_expr}) AS (column_no, value)"
    )
    edges_expr = f"get(CAST({literal(deciles)} AS array<array<double>>), column_no)"
    numeric_bin_expr = " + ".join(
        f"IF(get(edges, {i}) < value, 1, 0)" for i in range(_DRIFT_BINS - 1)
    )
    bin_expr = f"""CASE WHEN value IS NULL THEN {_MISSING_BIN}
                       WHEN column_no < {len(deciles)} THEN {numeric_bin_expr}
                       ELSE int(value) END"""
    return (
        with_sql_columns(values_df, {"edges": edges_expr})
        .groupBy(*group_keys, "column_no", *aliased_columns(bin=bin_expr))
        .agg(*aliased_columns(row_count="count(*)"))
    )


def _psi_term(actual: str, expected: str) -> str:
    actual = f"greatest({actual}, {_MIN_BIN_SHARE})"
    expected = f"greatest({expected}, {_MIN_BIN_SHARE})"
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def feature_drift(
    train_df: DataFrame, requests_df: DataFrame, roles: FeatureRoles
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and request month.

    Numeric features are binned at the training deciles. Text features have one bin per training
    category and one for all unseen categories. Missing values get a separate bin.
    """
    distributions, encoder = run_concurrently(
        train_df.sparkSession,
        lambda: compute_numeric_distributions(
            train_df, roles.numeric, exact_parts=_DRIFT_BINS
        ),
        lambda: FeatureEncoder.fit(train_df, FeatureRoles((), roles.text)),
    )
    deciles = [
        distributions[0, name].quantiles(_DRIFT_BINS) if distributions else []
        for name in roles.numeric
    ]
    features = roles.numeric + roles.text
    train_counts_df = _bin_counts(
        _encode_as_numeric(train_df, encoder, roles), roles, deciles
    )
    encoded_df = _encode_as_numeric(requests_df, encoder, roles).selectExpr(
        "request_id", _MONTH, *map(quoted, features)
    )
    (expected_df, totals), actual_df = run_concurrently(
        train_df.sparkSession,
        lambda: materialize_with_metrics(
            train_counts_df, rows=f"sum(row_count) div {len(features)}"
        ),
        lambda: materialize(
            _bin_counts(encoded_df.distinct(), roles, deciles, "month")
        ),
    )
    expected_df = expected_df.selectExpr(
        "column_no", "bin", f"row_count / {totals['rows'] or 1} AS expected"
    )
    monthly_totals_df = actual_df.groupBy("month").agg(
        *aliased_columns(requests=f"sum(row_count) div {len(features)}")
    )
    # Compute a baseline PSI as if no request fell in any training bin, then correct it for each
    # month's non-empty bins. This avoids a cross join between months and training values.
    empty_bin_term = _psi_term("0D", "expected")
    baseline_df = expected_df.groupBy("column_no").agg(
        *aliased_columns(baseline=f"sum({empty_bin_term})")
    )
    correction_expr = (
        f"sum({_psi_term('row_count / requests', 'expected')} - {empty_bin_term})"
    )
    return (
        actual_df.join(expected_df, ["column_no", "bin"], "left")
        .join(monthly_totals_df, "month")
        .groupBy("month", "column_no", "requests")
        .agg(*aliased_columns(correction=correction_expr))
        .join(baseline_df, "column_no", "left")
        .selectExpr(
            _MONTH_TEXT,
            f"{literal(features)}[column_no] AS column_name",
            "requests",
            "greatest(coalesce(baseline, 0D) + correction, 0D) AS psi",
        )
    )


def request_conversion(requests_df: DataFrame, prospects_df: DataFrame) -> DataFrame:
    """Compute request, customer and conversion metrics per month and pitched product.

    Uses each customer's latest known outcome. Requests are pre-aggregated per customer so that
    a high-volume shared account does not skew the join.
    """
    latest_outcomes_df = (
        prospects_df.filter("prod_taken IN (0, 1)")
        .groupBy("customer_id")
        .agg(*aliased_columns(outcome="max_by(prod_taken, row_no)"))
    )
    return (
        requests_df.selectExpr("request_id", _MONTH, "product_pitched", "customer_id")
        .distinct()
        .groupBy("month", "product_pitched", "customer_id")
        .agg(*aliased_columns(requests="count(*)"))
        .join(latest_outcomes_df, "customer_id", "left")
        .groupBy("month", "product_pitched")
        .agg(
            *aliased_columns(
                requests="sum(requests)",
                customers="count(customer_id)",
                decided_customers="count(outcome)",
                buyers="count_if(outcome = 1)",
                conversion="avg(outcome)",
            )
        )
        .selectExpr(_MONTH_TEXT, "* EXCEPT (month)")
    )
