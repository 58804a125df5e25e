"""Load CSV files with differing headers into a single typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import aliased_columns
from leadlens.operators import parsing
from leadlens.runtime import run_concurrently, materialize
from leadlens.schema import CSV_SPEC, LABEL, SchemaError
from leadlens.sources.deliveries import Deliveries, read_deliveries
from leadlens.sources.tables import write_report, write_table

_IS_LOADED = "status = 'loaded'"
_STATUS_COLUMNS = ("file_id", "status", "error_line", "error_reason")
_ERROR_MESSAGES = {
    "unreadable": "{file_id} has a header with bad quoting or a name twice.",
    "broken": "{file_id} is broken at line {error_line}: {error_reason}.",
    "missing_columns": "{file_id} lacks required columns: {missing_columns}.",
}


def load_records(deliveries: Deliveries, output: str) -> DataFrame:
    """Overwrite the `records` and `quarantine` tables under `output`, and return `records`.

    A value is null if its file lacks the column or the field cannot be cast to the column's type.
    """
    headers = parsing.with_header_positions(
        parsing.parse_headers(deliveries.headers), CSV_SPEC.required
    )
    lines = parsing.classify_lines(deliveries.lines, headers)
    records, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(parsing.parse_typed_records(lines), f"{output}/records"),
        lambda: write_table(parsing.get_malformed_lines(lines), f"{output}/quarantine"),
    )
    return records


def load_sound_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Load only fully valid files under `input_path`; return each file's status, row count and buyer count.

    The status is the first that applies: 'unreadable' for a header with bad quoting or duplicate names,
    'broken' for a malformed line (the first is at error_line), 'missing_columns', or else 'loaded'.
    Under `output`, this overwrites the JSON report `refused` and the table `records`, which holds the
    required columns of the loaded files, typed as in `load_records`, with each row's file and line.
    Zero-byte files have no header and are ignored.
    """
    deliveries = read_deliveries(spark, input_path)
    return _merge_records(deliveries.lines, _validate_deliveries(deliveries), output)


def load_or_fail(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Like `load_sound_files`, but raise `SchemaError` and write nothing if any file is rejected."""
    deliveries = read_deliveries(spark, input_path)
    file_statuses = _validate_deliveries(deliveries)
    if file_statuses.isEmpty():
        raise SchemaError(f"{input_path} is empty.")
    if rejected := file_statuses.filter(f"NOT {_IS_LOADED}").orderBy("file_id").first():
        raise SchemaError(_ERROR_MESSAGES[rejected.status].format(**rejected.asDict()))
    return _merge_records(deliveries.lines, file_statuses, output)


def _validate_deliveries(deliveries: Deliveries) -> DataFrame:
    """Return each file's validation status, header names and missing columns."""
    raw_headers = materialize(deliveries.headers)
    headers = parsing.check_headers(
        parsing.parse_headers(raw_headers), CSV_SPEC.required
    )
    first_errors = (
        parsing.get_malformed_lines(parsing.classify_lines(deliveries.lines, headers))
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                error_line="min(line_no)", error_reason="min_by(reason, line_no)"
            )
        )
    )
    status = """CASE WHEN names IS NULL THEN 'unreadable'
                     WHEN error_line IS NOT NULL THEN 'broken'
                     WHEN NOT admitted THEN 'missing_columns'
                     ELSE 'loaded' END"""
    joined = raw_headers.join(headers, "file_id", "left").join(
        first_errors, "file_id", "left"
    )
    return materialize(
        joined.selectExpr("*", f"{status} AS status").select(
            *_STATUS_COLUMNS, "missing_columns", "names"
        )
    )


def _merge_records(
    lines: DataFrame, file_statuses: DataFrame, output: str
) -> DataFrame:
    headers = parsing.with_header_positions(
        file_statuses.filter(_IS_LOADED).select("file_id", "names"), CSV_SPEC.required
    )
    records, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            parsing.parse_typed_records(parsing.classify_lines(lines, headers)),
            f"{output}/records",
        ),
        lambda: write_report(
            file_statuses.filter(f"NOT {_IS_LOADED}").drop("names"), f"{output}/refused"
        ),
    )
    count_exprs = {"loaded_rows": "count(*)", "buyers": f"count_if({LABEL} = 1)"}
    file_counts = records.groupBy("file_id").agg(*aliased_columns(**count_exprs))
    return (
        file_statuses.select(*_STATUS_COLUMNS)
        .join(file_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
    )
