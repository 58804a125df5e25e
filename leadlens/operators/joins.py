"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import with_sql_columns, column_list, is_in
from leadlens.runtime import materialize_with_metrics, get_shuffle_parallelism

BROADCAST_BYTES = 32 * 2**20

# Minimum fraction of rows for a key to count as hot, so there are at most 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.002

# Hot keys cannot be detected up front in a stream, so every key gets this many salt values.
STREAM_SALTS = 16


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    The lookup table is materialized to measure its size, unless `table_bytes` is provided.
    """
    if table_bytes is None:
        lookup_df, metrics = materialize_with_metrics(
            lookup_df, bytes="sum(octet_length(to_json(struct(*))))"
        )
        table_bytes = metrics["bytes"] or 0
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) to distribute their rows across all tasks.

    Hot keys are detected in one approximate pass over `rows`, and only their rows in `lookup_df`
    are replicated. For streaming input, every lookup row is replicated up to STREAM_SALTS times.
    `how` must be inner, left, semi or anti.
    """
    key_types = dict(rows.dtypes)
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(key_types[key]) for key in join_keys}
    )
    num_salts_expr = _salt_count_expr(rows, join_keys)
    # Hash the row contents so the salt is deterministic across stage retries. Identical rows
    # get the same salt, so any skew they cause is left to adaptive query execution (AQE).
    hash_columns = column_list(
        name for name, dtype in rows.dtypes if "map<" not in dtype
    )
    salted_df = with_sql_columns(
        rows, {"_salt": f"int(pmod(xxhash64({hash_columns}), {num_salts_expr}))"}
    )
    replicated_df = with_sql_columns(
        lookup_df, {"_salt": f"explode(sequence(0, {num_salts_expr} - 1))"}
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _salt_count_expr(rows: DataFrame, join_keys: Sequence[str]) -> str:
    """Return a SQL expression for the number of salt values to use for a row's join key."""
    num_partitions = get_shuffle_parallelism(rows.sparkSession)
    if rows.isStreaming:
        return str(min(STREAM_SALTS, num_partitions))
    key_hash = f"xxhash64({column_list(join_keys)})"
    hot_key_hashes = (
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_SHARE).first()[0]
    )
    return f"IF({is_in(key_hash, hot_key_hashes)}, {num_partitions}, 1)"
