"""Standalone imputation and scaling steps, and a report of their fitted statistics per fold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadlens.functions.sql import with_sql_columns
from leadlens.operators.distributions import compute_numeric_distributions
from leadlens.operators.encoding import FeatureEncoder, FeatureRoles, TextFeatureStats
from leadlens.operators.splitting import expand_training_folds
from leadlens.operators.statistics import text_counts, text_statistics
from leadlens.runtime import run_concurrently
from leadlens.sources.tables import create_summary_df

_FOLD_STATS_SCHEMA = (
    "fold_no int, column_name string, fit_rows bigint, fill_number double, mean double, std double, "
    "fill_text string, categories bigint"
)


def _replace_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, exprs: Mapping[str, str]
) -> DataFrame:
    return with_sql_columns(
        df, {name: exprs.get(name, f"CAST(NULL AS {dtype})") for name in columns}
    )


def impute_median(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute missing numeric values with the exact training median. Columns with no median become null."""
    encoder = FeatureEncoder.fit(train_df, FeatureRoles(tuple(columns), ()))
    return _replace_columns(
        df, columns, "double", {stats.name: stats.filled() for stats in encoder.numbers}
    )


def standard_scale(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute as in `impute_median`, then centre and scale by the population std (falling back to 1)."""
    encoder = FeatureEncoder.fit(train_df, FeatureRoles(tuple(columns), ()))
    return _replace_columns(
        df, columns, "double", {stats.name: stats.scaled() for stats in encoder.numbers}
    )


def impute_mode(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Impute null text values with the training mode. Columns with no mode become null."""
    stats_df = text_statistics(text_counts(train_df, columns)).filter("categories > 0")
    text_stats = [
        TextFeatureStats(row.column_name, row.mode, row.categories)
        for row in stats_df.collect()
    ]
    return _replace_columns(
        df, columns, "string", {stats.name: stats.filled() for stats in text_stats}
    )


def fold_feature_stats(df: DataFrame, roles: FeatureRoles, num_folds: int) -> DataFrame:
    """Return encoder statistics per fold_no and feature, fitted on the rows of the other folds."""
    spark = df.sparkSession
    train_df = expand_training_folds(df, num_folds)
    distributions, text_stats = run_concurrently(
        spark,
        lambda: compute_numeric_distributions(train_df, roles.numeric, "fold_no"),
        text_statistics(
            text_counts(train_df, roles.text, ["fold_no"]), ["fold_no"]
        ).collect,
    )
    report = {
        (fold, name): {"fold_no": fold, "column_name": name, "fit_rows": 0}
        for fold in range(num_folds)
        for name in roles.numeric + roles.text
    }
    for key, distribution in distributions.items():
        report[key].update(fit_rows=distribution.row_count)
        if distribution.count:
            mean, std = distribution.filled_moments()
            report[key].update(fill_number=distribution.median, mean=mean, std=std)
    for row in text_stats:
        report[row.fold_no, row.column_name].update(
            fit_rows=row.row_count,
            fill_text=row.mode,
            categories=row.categories or None,
        )
    return create_summary_df(spark, report.values(), _FOLD_STATS_SCHEMA)
