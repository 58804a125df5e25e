"""Generates candidate comparisons within hash buckets of any size, without materializing row pairs.

Similar rows share many buckets, so comparing them bucket by bucket would repeat the work. Each row
is therefore first assigned to a *home* group, where most of its matches are found once. Only buckets
that span several home groups are then searched. A large bucket is split into blocks, and each pair
of blocks is a *tile*: a unit of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import with_sql_columns, aliased_columns, is_in
from leadlens.llm.batches import Group
from leadlens.operators.joins import lookup_join
from leadlens.runtime import Store, get_shuffle_parallelism

TILE_KEYS = ("key", "low_block", "high_block")
BLOCK_ROWS = 512

# Hot key detection samples one in _PROBE_RATE rows; a key is hot if its sample count reaches the threshold.
_PROBE_RATE = 128
_HOT_KEY_THRESHOLD = 64


def find_shared_buckets(df: DataFrame, bucket_keys: Column) -> DataFrame:
    """Return the memberships (key, id, pivot) of buckets that contain more than one row.

    `bucket_keys` is the array of a row's buckets, and the pivot is the bucket's minimum id. A hot
    bucket that would overload a task is already known to be shared, so its key is salted to spread
    its rows across all tasks, and its pivot is the minimum id of a sample.
    """

    def explode_memberships(source_df: DataFrame) -> DataFrame:
        return source_df.select("id", F.explode(bucket_keys).alias("key"))

    hot_buckets = (
        explode_memberships(df.filter(f"pmod(xxhash64(id), {_PROBE_RATE}) = 0"))
        .groupBy("key")
        .agg(*aliased_columns(sightings="count(*)", pivot="min(id)"))
        .filter(f"sightings >= {_HOT_KEY_THRESHOLD}")
        # At most this many buckets can each exceed the average partition size.
        .orderBy(F.desc("sightings"), "key")
        .take(get_shuffle_parallelism(df.sparkSession))
    )
    is_hot = is_in("key", (bucket.key for bucket in hot_buckets))
    hot_pivot = (
        "map("
        + ", ".join(f"{bucket.key}L, {bucket.pivot}L" for bucket in hot_buckets)
        + ")[key]"
        if hot_buckets
        else "NULL"
    )
    window = (
        "OVER (PARTITION BY key, salt)" if hot_buckets else "OVER (PARTITION BY key)"
    )
    return (
        with_sql_columns(explode_memberships(df), {"salt": f"IF({is_hot}, id, 0)"})
        .selectExpr(
            "key", "id", f"min(id) {window} AS pivot", f"count(*) {window} AS size"
        )
        .filter(f"size > 1 OR {is_hot}")
        .selectExpr("key", "id", f"IF({is_hot}, {hot_pivot}, pivot) AS pivot")
    )


def assign_home_pivots(memberships: DataFrame) -> DataFrame:
    """Assign each id its most frequent pivot as `home`, breaking ties by the smallest pivot."""
    pivot_counts = (
        memberships.repartition("id")
        .groupBy("id", "pivot")
        .agg(*aliased_columns(times="count(*)"))
    )
    return pivot_counts.groupBy("id").agg(
        *aliased_columns(home="min(struct(-times, pivot)).pivot")
    )


def tile_all_pairs(df: DataFrame, store: Store, block_rows: int) -> DataFrame:
    """Replicate rows (key, id, ...) into tiles so that each pair with the same key is compared exactly once."""
    bucket_sizes = store(
        df.groupBy("key")
        .agg(*aliased_columns(open_rows="count(*)"))
        .filter("open_rows > 1")
    )
    return _assign_tiles(
        with_sql_columns(
            df.join(bucket_sizes, "key"), {"settled": "false", "settled_rows": "0"}
        ),
        block_rows,
    )


def tile_cross_group_pairs(
    memberships: DataFrame, group_column: str, store: Store, block_rows: int
) -> DataFrame:
    """Tile like `tile_all_pairs`, for when rows with the same `group_column` value need not be compared.

    Single-group buckets are skipped. In a large bucket the largest group is compared only with the
    other groups, so its cost is linear in its size.
    """
    buckets = _find_multi_group_buckets(
        memberships, group_column, "id", f"size > {block_rows}", store
    )
    return _assign_tiles(
        with_sql_columns(
            memberships.join(buckets, "key"), {"settled": f"{group_column} <=> crowd"}
        ).drop("crowd"),
        block_rows,
    )


def tile_skewed_cross_group_pairs(
    memberships: DataFrame,
    all_rows: DataFrame,
    group_column: str,
    varying_column: str,
    store: Store,
    block_rows: int,
) -> DataFrame:
    """Tile like `tile_cross_group_pairs`, but tile each large dominant group once instead of once per bucket.

    Such a group is removed from its buckets and read from `all_rows`, which has one row per id. Rows
    that shared a bucket with it are compared with it in tiles flagged `hosted` and keyed by the group.
    Buckets with only one distinct value of `varying_column` are also skipped.
    """
    buckets = _find_multi_group_buckets(
        memberships, group_column, varying_column, f"4 * top.size > {block_rows}", store
    )
    non_dominant = store(
        memberships.join(buckets, "key").filter(f"NOT {group_column} <=> crowd")
    )
    probe_rows = (
        non_dominant.filter("crowd IS NOT NULL")
        .selectExpr("crowd AS key", *all_rows.columns)
        .distinct()
    )
    dominant_rows = all_rows.selectExpr(f"{group_column} AS key", "*").join(
        buckets.selectExpr("crowd AS key"), "key", "semi"
    )
    rekeyed = store(
        with_sql_columns(probe_rows, {"settled": "false"}).unionByName(
            with_sql_columns(dominant_rows, {"settled": "true"})
        )
    )
    sizes = rekeyed.groupBy("key").agg(
        *aliased_columns(
            open_rows="count_if(NOT settled)", settled_rows="count_if(settled)"
        )
    )
    skewed_rows = with_sql_columns(
        lookup_join(rekeyed, sizes, ["key"], "inner"), {"hosted": "1"}
    )
    regular_rows = with_sql_columns(
        non_dominant.filter("open_rows > 1"),
        {"hosted": "0", "settled": "false", "settled_rows": "0"},
    )
    return _assign_tiles(
        regular_rows.drop("crowd").unionByName(skewed_rows), block_rows
    )


def _find_multi_group_buckets(
    memberships: DataFrame,
    group_column: str,
    varying_column: str,
    skew_condition: str,
    store: Store,
) -> DataFrame:
    """Return the buckets that have multiple groups and multiple values of `varying_column`.

    Where `skew_condition` holds, `crowd` is the bucket's largest group; otherwise it is null.
    `settled_rows` and `open_rows` count the rows inside and outside that group.
    """
    group_stats = memberships.groupBy("key", group_column).agg(
        *aliased_columns(
            size="count(*)",
            least=f"min({varying_column})",
            greatest=f"max({varying_column})",
        )
    )
    bucket_stats = group_stats.groupBy("key").agg(
        *aliased_columns(
            size="sum(size)",
            top=f"max(struct(size, {group_column}))",
            mixed="count(*) > 1 AND min(least) < max(greatest)",
        )
    )
    # Joining a materialized table instead of an aggregate lets Spark split skewed partitions.
    return store(
        bucket_stats.filter("mixed").selectExpr(
            "key",
            f"IF({skew_condition}, top.{group_column}, NULL) AS crowd",
            f"IF({skew_condition}, top.size, 0) AS settled_rows",
            "size - settled_rows AS open_rows",
        )
    )


def _assign_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Hash each row to a block and replicate it to every tile that includes that block.

    Open blocks (rows not flagged `settled`) are numbered first and paired with every block. Blocks
    of `settled` rows are paired only with open blocks.
    """
    open_blocks, settled_blocks = (
        f"int(ceil({count_column} / {block_rows}))"
        for count_column in ("open_rows", "settled_rows")
    )
    row_hash = "xxhash64(key, id)"
    block = f"int(IF(settled, {open_blocks} + pmod({row_hash}, {settled_blocks}), pmod({row_hash}, {open_blocks})))"
    paired_block = (
        f"explode(sequence(0, {open_blocks} + IF(settled, 0, {settled_blocks}) - 1))"
    )
    replicated = with_sql_columns(df, {"block": block, "faced": paired_block})
    tiled = with_sql_columns(
        replicated,
        {"low_block": "least(block, faced)", "high_block": "greatest(block, faced)"},
    )
    return tiled.drop("faced", "settled", "open_rows", "settled_rows")


def find_matching_pairs(
    tile: Group, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's candidate pairs that satisfy `predicate`.

    `predicate` maps the row indices of the two blocks to a boolean matrix.
    """
    left, right = (
        np.flatnonzero(tile["block"] == tile[side])
        for side in ("low_block", "high_block")
    )
    left_idx, right_idx = np.nonzero(predicate(left, right))
    if tile["low_block"][0] == tile["high_block"][0]:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    return left[left_idx], right[right_idx]
