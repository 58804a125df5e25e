"""Train/test splits and cross-validation folds that are independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from leadlens.functions.numbers import row_hash
from leadlens.functions.sql import with_sql_columns, window_clause, quoted
from leadlens.operators.ranking import (
    split_ordered_groups,
    sorted_running_totals,
    with_hash_range_buckets,
    with_range_buckets,
)
from leadlens.runtime import materialize, materialize_with_metrics
from leadlens.schema import FOLDS, SEED

TRAIN_SHARE = Fraction(4, 5)

# Use two hashes so that collisions are negligible even with trillions of rows.
SHUFFLE_ORDER_COLS = ("_shuffle_high", "_shuffle_low")


def with_shuffle_order(
    df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add SHUFFLE_ORDER_COLS, a seeded random sort key for rows that are unique on `key_cols`."""
    return with_sql_columns(
        df,
        dict(
            zip(
                SHUFFLE_ORDER_COLS,
                (row_hash(key_cols, seed), row_hash(key_cols, ~seed)),
            )
        ),
    )


def split_shuffled(
    shuffled_df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    train_share: Fraction = TRAIN_SHARE,
    output_col: str = "split",
) -> DataFrame:
    """Assign rows with SHUFFLE_ORDER_COLS to 'train' or 'test', with exact sizes per class.

    Each `by` group of n rows gets floor(n * train_share) training rows, allocated across classes
    by the largest remainder method, with ties going to the smaller label. Labels must be non-null
    and may have any cardinality. The input is scanned three times.
    """

    def compute_split_points(class_sizes: DataFrame) -> DataFrame:
        class_sizes, metrics = materialize_with_metrics(
            class_sizes.drop("lowest"), count="count(*)"
        )
        train_size = (
            f"size_total * {train_share.numerator} div {train_share.denominator}"
        )
        quota_numerator = f"CAST({train_size} AS decimal(19, 0)) * size"
        quotas = with_sql_columns(
            sorted_running_totals(
                class_sizes, by, [label_col], ["size"], metrics["count"]
            ),
            {
                "_quota": f"{quota_numerator} div size_total",
                "_shortfall": f"size_total - {quota_numerator} % size_total",
                "_turn": "1L",
            },
        )
        ranked_quotas = sorted_running_totals(
            quotas, by, ["_shortfall", label_col], ["_turn", "_quota"], metrics["count"]
        )
        return with_sql_columns(
            ranked_quotas,
            {
                "cuts": f"array(_quota + int(_turn_so_far <= {train_size} - _quota_total))"
            },
        )

    bucketed_df = with_hash_range_buckets(shuffled_df, SHUFFLE_ORDER_COLS[0])
    split_df = split_ordered_groups(
        bucketed_df,
        [*by, label_col],
        SHUFFLE_ORDER_COLS,
        2,
        compute_split_points,
        output_col,
    )
    return with_sql_columns(
        split_df, {output_col: f"IF({quoted(output_col)} = 0, 'train', 'test')"}
    )


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    train_share: Fraction = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a random `split` column with exact sizes per class. Rows must be unique on `key_cols`."""
    shuffled_df = with_shuffle_order(df, key_cols, seed)
    return split_shuffled(shuffled_df, label_col, train_share=train_share).drop(
        *SHUFFLE_ORDER_COLS
    )


def stable_split(
    df: DataFrame, key_col: str, train_share: Fraction = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column by hashing `key_col`, so assignments stay stable as the table grows.

    Split proportions are approximate. This is a plain projection, so it also supports streaming.
    """
    bucket_expr = f"pmod({row_hash([key_col], seed)}, {train_share.denominator})"
    return with_sql_columns(
        df, {"split": f"IF({bucket_expr} < {train_share.numerator}, 'train', 'test')"}
    )


def stratified_folds(
    df: DataFrame, label_col: str, row_id_col: str | None, num_folds: int = FOLDS
) -> DataFrame:
    """Add `fold_no` by splitting each class into contiguous blocks ordered by the unique `row_id_col`.

    Block sizes match a round-robin allocation of all rows, with classes in order of first
    appearance, so fold sizes differ by at most one row both overall and per class. If
    `row_id_col` is None, rows are ordered by a hash of their content.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def compute_split_points(class_sizes: DataFrame) -> DataFrame:
        fold_size_exprs = (
            f"(_dealt + {offset}) div {num_folds} - (_dealt - size + {offset}) div {num_folds}"
            for offset in range(num_folds - 1, 0, -1)
        )
        split_points = ", ".join(
            accumulate(fold_size_exprs, lambda acc, expr: f"{acc} + {expr}")
        )
        cumulative_sizes = class_sizes.selectExpr(
            "*",
            f"sum(size) {window_clause([], ['lowest', quoted(label_col)])} AS _dealt",
        )
        return cumulative_sizes.selectExpr("*", f"array({split_points}) AS cuts")

    if row_id_col is None:
        # Only duplicate rows need the tie-breaker, and they are interchangeable.
        order_cols = ["_content", "_copy"]
        content_hash = f"shiftright({row_hash(df.columns, SEED)}, 11)"
        df = materialize(
            with_sql_columns(
                df, {"_content": content_hash, "_copy": "monotonically_increasing_id()"}
            )
        )
    else:
        order_cols = [quoted(row_id_col)]
    folds_df = split_ordered_groups(
        with_range_buckets(df, order_cols),
        [label_col],
        order_cols,
        num_folds,
        compute_split_points,
        "fold_no",
    )
    return folds_df.drop("_content", "_copy")


def expand_training_folds(folds_df: DataFrame, num_folds: int) -> DataFrame:
    """Replicate each row once for every `fold_no` other than its own validation fold."""
    other_folds = ", ".join(
        f"(fold_no + {offset}) % {num_folds}" for offset in range(1, num_folds)
    )
    return with_sql_columns(folds_df, {"fold_no": f"explode(array({other_folds}))"})
