"""Streaming jobs that count, clean and upsert incoming customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlens.functions.sql import with_sql_columns, quoted
from leadlens.operators import parsing
from leadlens.operators.cleaning import nan_to_null, normalize_text
from leadlens.runtime import run_concurrently
from leadlens.schema import CSV_SPEC, FEATURES, LABEL, TableSpec
from leadlens.streaming.job import StreamJob, deduplicate_stream
from leadlens.streaming.tables import AppendTable, KeyedTable, held, last_write_wins

_LINE_COUNT_COLUMNS = (
    "records",
    "blank_lines",
    "malformed_lines",
    "buyers",
    "unlabeled",
    "missing_cells",
)


def register_counts(
    lines_df: DataFrame, headers_df: DataFrame, output: str, spec: TableSpec = CSV_SPEC
) -> StreamJob:
    """Maintain per-file counts in the `counts` table and quarantine malformed lines."""
    spark = lines_df.sparkSession
    merge_exprs = last_write_wins("admitted") | {
        name: f"sum({name})" for name in _LINE_COUNT_COLUMNS
    }
    counts_table = KeyedTable(spark, f"{output}/counts", "file_id", merge_exprs)
    quarantine_table = AppendTable(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: counts_table.upsert(
                parsing.count_lines(batch_df, spec.label), batch_id
            ),
            lambda: quarantine_table.append(
                parsing.get_malformed_lines(batch_df), batch_id
            ),
        )

    checked_headers_df = parsing.check_headers(
        parsing.parse_headers(headers_df), spec.required
    )
    classified_df = parsing.classify_lines(
        lines_df, checked_headers_df.select("file_id", "names", "admitted")
    )
    return StreamJob(classified_df, write_batch, output, counts_table.read)


def clean_prospects(prospects_df: DataFrame, output: str) -> StreamJob:
    """Clean customer rows and append them to the `labeled` or `unlabeled` table.

    Redelivered rows are deduplicated on row_no. The result unions both tables, identified by `destination`.
    """
    spark = prospects_df.sparkSession
    routes = {"labeled": f"{LABEL} IS NOT NULL", "unlabeled": f"{LABEL} IS NULL"}
    tables = {name: AppendTable(spark, f"{output}/{name}") for name in routes}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            for name, condition in routes.items():
                tables[name].append(batch_df.filter(condition), batch_id)

    def read_result() -> DataFrame:
        labeled_df, unlabeled_df = (
            with_sql_columns(tables[name].read(), {"destination": f"'{name}'"})
            for name in routes
        )
        return labeled_df.unionByName(unlabeled_df)

    cleaned_df = normalize_text(nan_to_null(deduplicate_stream(prospects_df, "row_no")))
    return StreamJob(cleaned_df, write_batch, output, read_result)


def upsert_prospects(prospects_df: DataFrame, output: str) -> StreamJob:
    """Upsert each customer's latest row (highest row_no) into the `customers` table.

    The merge uses row_no rather than arrival order, so duplicates and late rows need no streaming state.
    """
    value_exprs = {
        name: f"max_by({quoted(name)}, row_no)" for name in (LABEL, *FEATURES)
    }
    merge_exprs = {
        "row_no": "max(row_no)",
        "first_row_no": "min(first_row_no)",
        **value_exprs,
    }
    customers_table = KeyedTable(
        prospects_df.sparkSession, f"{output}/customers", "customer_id", merge_exprs
    )
    updates_df = nan_to_null(
        prospects_df.selectExpr(
            "customer_id", "row_no", "row_no AS first_row_no", *value_exprs
        )
    )
    return StreamJob(updates_df, customers_table.upsert, output, customers_table.read)
