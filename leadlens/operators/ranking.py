"""Exact ranks, running totals and ordered splits within groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid that, the sort order
is first divided into range buckets of similar size. Windows are partitioned by group and bucket,
and a small table of per-bucket totals provides each bucket's starting offset.

`order_by` is a list of numeric SQL expressions sorted ascending; negate one to sort descending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    number_array,
    window_clause,
    quoted,
)
from leadlens.operators.joins import lookup_join
from leadlens.runtime import materialize, get_shuffle_parallelism

RANGE_BUCKET_COL = "_range"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_MAX_RANGE_BUCKETS = 2**14

# Range bucketing is not worth the overhead for tables known to have at most this many rows.
MAX_SINGLE_TASK_ROWS = 10_000


def get_range_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count that gives each shuffle partition several range buckets."""
    return min(4 * get_shuffle_parallelism(spark), _MAX_RANGE_BUCKETS)


def quantile_edges(value_expr: str, num_buckets: int) -> str:
    """Return a SQL aggregate for the distinct, ascending edges that split `value_expr` into similar-sized buckets."""
    percentiles = number_array([i / num_buckets for i in range(1, num_buckets)])
    return f"array_distinct(percentile_approx({value_expr}, {percentiles}, {4 * num_buckets}))"


def assign_range_bucket(
    df: DataFrame, value_expr: str, edges_expr: str, max_edges: int, output_col: str
) -> DataFrame:
    """Add the range bucket of `value_expr`, given an ascending array of bucket edges.

    Even buckets hold values between edges. Odd buckets hold values equal to an edge, so a very
    frequent value gets its own bucket. The binary search is a SQL `aggregate` with one step per bit.
    With one column per step, the expression would grow exponentially under predicate pushdown.
    """
    bits = literal(
        [2**exponent for exponent in reversed(range(max_edges.bit_length()))]
    )
    merge_expr = f"(_below, _bit) -> IF(get({edges_expr}, _below + _bit - 1) < {value_expr}, _below + _bit, _below)"
    finish_expr = (
        f"_below -> 2 * _below + IF(get({edges_expr}, _below) = {value_expr}, 1, 0)"
    )
    return with_sql_columns(
        df, {output_col: f"aggregate({bits}, 0, {merge_expr}, {finish_expr})"}
    )


def with_range_buckets(
    df: DataFrame, order_by: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add RANGE_BUCKET_COL, non-decreasing along `order_by`, using one approximate quantile pass.

    Later expressions subdivide only the buckets of tied rows. If given, `like` is a cheaper table
    with a similar distribution to estimate the quantiles from. It affects bucket balance, never results.
    """
    num_buckets = get_range_bucket_count(df.sparkSession)
    reference_df = df if like is None else like
    edges_by_level = reference_df.selectExpr(
        *(quantile_edges(expr, num_buckets) for expr in order_by)
    ).first()
    for level, (expr, edges) in enumerate(zip(order_by, edges_by_level)):
        df = assign_range_bucket(
            df, expr, number_array(edges or [0]), len(edges or [0]), "_place"
        )
        sub_bucket_expr = f"{RANGE_BUCKET_COL} * {2 * num_buckets}L + IF({RANGE_BUCKET_COL} % 2 = 1, _place, 0)"
        df = with_sql_columns(
            df, {RANGE_BUCKET_COL: sub_bucket_expr if level else "_place"}
        ).drop("_place")
    return df


def with_hash_range_buckets(df: DataFrame, hash_expr: str) -> DataFrame:
    """Add RANGE_BUCKET_COL for a sort order that starts with a 64-bit hash. No quantile pass is needed."""
    num_bits = get_range_bucket_count(df.sparkSession).bit_length() + 2
    return with_sql_columns(
        df, {RANGE_BUCKET_COL: f"shiftright({hash_expr}, {64 - num_bits})"}
    )


def with_sorted_range_buckets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add RANGE_BUCKET_COL by range partitioning on columns of any sortable type. Triggers a shuffle."""
    # The range partitioner uses sampling, so materialize the result to keep repeated reads consistent.
    return materialize(
        with_sql_columns(
            df.repartitionByRange(*map(quoted, columns)),
            {RANGE_BUCKET_COL: "spark_partition_id()"},
        )
    )


def running_totals(
    bucketed_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add `<name>_so_far` (inclusive running total) and `<name>_total` for each of `sum_columns`.

    Each bucket's starting offset is unioned in as an extra row that sorts first in its window.
    Unlike a join, this needs no broadcast and treats null keys like any other key.
    """
    bucket_keys = [*group_keys, RANGE_BUCKET_COL]
    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        *aliased_columns(**{name: f"sum({name})" for name in sum_columns})
    )
    offsets_df = bucket_totals_df.selectExpr(
        *map(quoted, bucket_keys),
        *(
            f"sum({name}) {window_clause(group_keys, [RANGE_BUCKET_COL], _CUMULATIVE_FRAME)} - {name} AS {name}"
            for name in sum_columns
        ),
        *(
            f"sum({name}) {window_clause(group_keys)} AS {name}_total"
            for name in sum_columns
        ),
        "true AS _carried",
    )
    window = window_clause(
        bucket_keys, ["_carried NULLS LAST", *order_by], _CUMULATIVE_FRAME
    )
    sum_exprs = {f"{name}_so_far": f"sum({name}) {window}" for name in sum_columns}
    sum_exprs |= {
        f"{name}_total": f"max({name}_total) {window}" for name in sum_columns
    }
    cumulative_df = with_sql_columns(
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True), sum_exprs
    )
    return cumulative_df.filter("_carried IS NULL").drop("_carried", RANGE_BUCKET_COL)


def sorted_running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_columns: Sequence[str],
    sum_columns: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Compute `running_totals` ordered by columns of any sortable type. `row_count` affects only the query plan."""
    order_by = list(map(quoted, sort_columns))
    if row_count > MAX_SINGLE_TASK_ROWS:
        return running_totals(
            with_sorted_range_buckets(df, [*group_keys, *sort_columns]),
            group_keys,
            order_by,
            sum_columns,
        )
    sum_exprs = {
        f"{name}_so_far": f"sum({name}) {window_clause(group_keys, order_by, _CUMULATIVE_FRAME)}"
        for name in sum_columns
    }
    return with_sql_columns(
        df,
        sum_exprs
        | {
            f"{name}_total": f"sum({name}) {window_clause(group_keys)}"
            for name in sum_columns
        },
    )


def with_row_numbers(
    bucketed_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a one-based row number within each group."""
    numbered_df = running_totals(
        with_sql_columns(bucketed_df, {"_row": "1L"}), group_keys, order_by, ["_row"]
    )
    return numbered_df.withColumnRenamed("_row_so_far", output_col).drop(
        "_row", "_row_total"
    )


def with_ranks(
    df: DataFrame,
    group_keys: Sequence[str],
    value_expr: str,
    row_id_col: str,
    output_col: str,
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a smaller, non-null `value_expr`.

    All rows in a bucket of ties have the same rank, so those buckets are salted by `row_id_col` to avoid skew.
    """
    num_salts = get_shuffle_parallelism(df.sparkSession)
    salt_expr = f"IF({RANGE_BUCKET_COL} % 2 = 1, pmod(xxhash64({quoted(row_id_col)}), {num_salts}), 0)"
    bucketed_df = with_sql_columns(
        with_range_buckets(df, [value_expr]), {"_salt": salt_expr}
    )
    bucket_keys = [*group_keys, RANGE_BUCKET_COL, "_salt"]
    preceding_window = window_clause(
        group_keys,
        [RANGE_BUCKET_COL],
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    bucket_sizes_df = bucketed_df.groupBy(*bucket_keys).agg(
        *aliased_columns(_rows="count(*)")
    )
    offsets_df = with_sql_columns(
        bucket_sizes_df, {"_before": f"coalesce(sum(_rows) {preceding_window}, 0)"}
    )
    window = window_clause(bucket_keys, ["_before NULLS LAST", value_expr])
    ranked_df = with_sql_columns(
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True),
        {output_col: f"max(_before) {window} + rank() {window} - 1"},
    )
    return ranked_df.filter("_before IS NULL").select(
        *map(quoted, df.columns), output_col
    )


def split_ordered_groups(
    bucketed_df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    num_splits: int,
    add_split_offsets: Callable[[DataFrame], DataFrame],
    output_col: str,
) -> DataFrame:
    """Divide each group into `num_splits` consecutive splits of exact sizes, numbered from 0 in `output_col`.

    `add_split_offsets` receives one row per group with the group keys, `size` and `lowest` (the
    minimum of the first sort expression). It must add `cuts`, the starting row offset of each split
    after the first. Group keys must not be null and the sort order must have no ties.

    Only buckets containing a split boundary are sorted, to find the first row of each split. Rows are
    then assigned by comparing against those boundaries, without a shuffle. `bucketed_df` is read three times.
    """
    sort_key_expr = (
        "struct("
        + ", ".join(f"{expr} AS k{i}" for i, expr in enumerate(order_by))
        + ")"
    )
    bucket_keys = [*group_keys, RANGE_BUCKET_COL]
    bucket_stats_df = bucketed_df.groupBy(*bucket_keys).agg(
        *aliased_columns(_rows="count(*)", lowest=f"min({order_by[0]})")
    )
    group_stats_df = bucket_stats_df.groupBy(*group_keys).agg(
        *aliased_columns(
            size="sum(_rows)",
            lowest="min(lowest)",
            _ranges=f"collect_list(struct({RANGE_BUCKET_COL}, _rows))",
        )
    )
    boundary_buckets_df = (
        add_split_offsets(group_stats_df)
        .selectExpr(*map(quoted, group_keys), "cuts", "inline(_ranges)")
        .selectExpr(
            "*",
            f"sum(_rows) {window_clause(group_keys, [RANGE_BUCKET_COL], _CUMULATIVE_FRAME)} - _rows AS _before",
        )
        .selectExpr(
            "*", "filter(cuts, c -> c >= _before AND c < _before + _rows) AS _cuts"
        )
        .filter("size(_cuts) > 0")
        .selectExpr(*map(quoted, bucket_keys), "_before", "_cuts")
    )
    sort_keys_df = bucketed_df.selectExpr(
        *map(quoted, bucket_keys), f"{sort_key_expr} AS _place"
    )
    boundaries_df = (
        lookup_join(sort_keys_df, boundary_buckets_df, bucket_keys, "inner")
        .selectExpr(
            "*",
            f"_before + row_number() {window_clause(bucket_keys, ['_place'])} - 1 AS _preceding",
        )
        .selectExpr("*", "explode(_cuts) AS _cut")
        .filter("_cut = _preceding")
        .groupBy(*group_keys)
        .agg(*aliased_columns(_starts="collect_list(_place)"))
    )
    split_index_expr = " + ".join(
        f"IF({sort_key_expr} >= get(_starts, {i}), 1, 0)" for i in range(num_splits - 1)
    )
    assigned_df = with_sql_columns(
        lookup_join(bucketed_df, boundaries_df, group_keys),
        {output_col: split_index_expr},
    )
    return assigned_df.selectExpr(
        *(quoted(c) for c in bucketed_df.columns if c != RANGE_BUCKET_COL),
        quoted(output_col),
    )


def with_sorted_index(
    df: DataFrame, sort_columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based index to distinct rows, ordered by columns of any sortable type, such as strings."""
    numbered_df = with_row_numbers(
        with_sorted_range_buckets(df, sort_columns),
        [],
        list(map(quoted, sort_columns)),
        output_col,
    )
    return with_sql_columns(numbered_df, {output_col: f"{quoted(output_col)} - 1"})
