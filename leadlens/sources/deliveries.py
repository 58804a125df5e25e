"""Read and write CSV deliveries with differing headers as a pair of header and line DataFrames."""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    window_clause,
)
from leadlens.operators.joins import lookup_join
from leadlens.operators.ranking import RANGE_BUCKET_COL, with_range_buckets
from leadlens.runtime import materialize, get_shuffle_parallelism, stage
from leadlens.sources import files

# Part files target the smaller size until there is one per task, and are capped at the larger size.
LINES_PER_SMALL_PART = 10_000
LINES_PER_PART = 1_000_000

# Readers strip one byte order mark, so an extra one is written if the header itself starts with a BOM.
_BOM = literal("\ufeff")


class Deliveries(NamedTuple):
    """CSV deliveries as `headers` (file_id, header_text) and `lines` (file_id, line_id, line_text)."""

    headers: DataFrame
    lines: DataFrame


def write_deliveries(
    deliveries: Deliveries, path: str, part_lines: int = LINES_PER_PART
) -> None:
    """Overwrite `path` with one `file_id=...` directory of CSV part files per delivery.

    Large deliveries are hash-partitioned into multiple parts, so no task writes an entire one.
    Each part contains the header followed by its lines, sorted by line_id.
    """
    headers_df, lines_df = deliveries
    part_counts_df = lines_df.groupBy("file_id").agg(
        *aliased_columns(
            parts=_part_count_expr(lines_df.sparkSession, "count(*)", part_lines)
        )
    )
    layout_df = materialize(
        headers_df.join(part_counts_df, "file_id", "left").fillna({"parts": 1})
    )
    joined_df = lookup_join(
        lines_df, layout_df.select("file_id", "parts"), ["file_id"], "inner"
    )
    parts_df = with_sql_columns(layout_df, {"part": "explode(sequence(0, parts - 1))"})
    _write_parts(
        parts_df,
        with_sql_columns(joined_df, {"part": "pmod(xxhash64(line_id), parts)"}),
        path,
    )


def write_deliveries_in_order(
    deliveries: Deliveries, path: str, part_lines: int = LINES_PER_PART
) -> None:
    """Like `write_deliveries`, but range-partition the lines so that each keeps its line_no.

    This requires an extra pass over line_id, and part sizes are only approximately equal.
    """
    headers_df = deliveries.headers
    bucketed_df = with_range_buckets(deliveries.lines, ["line_id"])
    total_expr = f"sum(size) {window_clause(['file_id'])}"
    offset_expr = f"sum(size) {window_clause(['file_id'], [RANGE_BUCKET_COL])} - size"
    part_expr = f"floor(({offset_expr}) / {total_expr} * {_part_count_expr(bucketed_df.sparkSession, total_expr, part_lines)})"
    bucket_sizes_df = bucketed_df.groupBy("file_id", RANGE_BUCKET_COL).agg(
        *aliased_columns(size="count(*)")
    )
    bucket_parts_df = materialize(
        bucket_sizes_df.join(headers_df, "file_id", "semi").selectExpr(
            "file_id", RANGE_BUCKET_COL, f"{part_expr} AS part"
        )
    )
    parts_df = headers_df.join(
        bucket_parts_df.select("file_id", "part").distinct(), "file_id", "left"
    ).fillna({"part": 0})
    _write_parts(
        parts_df,
        lookup_join(
            bucketed_df, bucket_parts_df, ["file_id", RANGE_BUCKET_COL], "inner"
        ),
        path,
    )


def _part_count_expr(spark: SparkSession, line_count_expr: str, part_lines: int) -> str:
    """Return a SQL expression for a delivery's number of part files, given its line count."""
    small_part_count_expr = f"least(ceil({line_count_expr} / {LINES_PER_SMALL_PART}), {get_shuffle_parallelism(spark)})"
    return f"greatest({small_part_count_expr}, ceil({line_count_expr} / {part_lines}))"


def _write_parts(parts_df: DataFrame, lines_df: DataFrame, path: str) -> None:
    """Write one file per (file_id, part), containing its header_text followed by its lines."""
    header_lines_df = parts_df.selectExpr(
        "file_id",
        "part",
        "bigint(NULL) AS line_id",
        f"IF(startswith(header_text, {_BOM}), concat({_BOM}, header_text), header_text) AS line_text",
    )
    # Make the partition columns non-nullable to preserve the sort order. The writer maps empty
    # strings to null in nullable partition columns, which would trigger another sort.
    partition_exprs = {
        "file_id": "coalesce(string(file_id), '')",
        "part": "coalesce(lpad(part, 8, '0'), '')",
    }
    sorted_df = (
        with_sql_columns(
            header_lines_df.union(lines_df.select(*header_lines_df.columns)),
            partition_exprs,
        )
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_id")
    )
    files.safe_overwrite_writer(sorted_df.drop("line_id"), path).partitionBy(
        "file_id", "part"
    ).text(path, lineSep="\r\n")


def read_deliveries(spark: SparkSession, path: str) -> Deliveries:
    """Read one CSV file, or a directory in which each file or subdirectory of part files is a delivery.

    file_id is the file or subdirectory name without any `file_id=` prefix. Large files are read
    in splits. All parts of a delivery must have the same header. Each line includes its
    `source_file`, and line_id is its line number in that file (the header is line 1). `line_no` is its
    line number in the whole delivery, as if the parts were concatenated in name order under one header.
    """
    files.require_path_exists(spark, path, "delivery")
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    # The `place` IDs are consecutive within a split. Stage them so they stay stable across task retries.
    staged_df = stage(raw_df)
    split_stats_df = staged_df.groupBy("source_file", "split").agg(
        *aliased_columns(first="min(place)", size="count(*)")
    )
    offsets_df = with_sql_columns(
        split_stats_df,
        {"file_id": _delivery_name_expr("source_file", files.full_uri(spark, path))},
    ).selectExpr(
        "source_file",
        "split",
        "file_id",
        f"sum(size) {window_clause(['file_id', 'source_file'], ['split'])} - size - first + 1 AS shift",
        f"sum(size - int(split = 0)) {window_clause(['file_id'], ['source_file', 'split'])} - size - first + 2 AS whole_shift",
    )
    numbered_df = lookup_join(
        staged_df, offsets_df, ["source_file", "split"], "inner"
    ).selectExpr(
        "place + shift AS line_id",
        "file_id",
        "line_text",
        "source_file",
        "place + whole_shift AS line_no",
    )
    mismatch_error_expr = "raise_error(concat('The parts of delivery ', file_id, ' have different headers.'))"
    header_aggs = aliased_columns(
        header_text=f"IF(min(line_text) = max(line_text), min(line_text), {mismatch_error_expr})"
    )
    return Deliveries(
        numbered_df.filter("line_id = 1").groupBy("file_id").agg(*header_aggs),
        numbered_df.filter("line_id > 1"),
    )


def _delivery_name_expr(file_uri_expr: str, root_uri: str) -> str:
    """Return a SQL expression for the first path segment below the root, or the root's name if it is the file."""
    depth = urlsplit(root_uri).path.rstrip("/").count("/")
    pattern = f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{0,{depth}}}/(?:file_id=)?([^/]++)"
    return f"url_decode(replace(regexp_extract({file_uri_expr}, {literal(pattern)}), '+', '%2B'))"
