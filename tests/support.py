"""Helpers for building small tables and comparing results."""

import contextlib
import csv
import io
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlens.sources.tables import SCHEMAS, create_summary_df, table_path


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    columns = StructType.fromDDL(schema).names
    return create_summary_df(
        spark,
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def write_parquet_file(path, schema, rows):
    """Write dict rows to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )
    return str(path)


def write_csv_file(path, rows):
    """Write dict rows to a single CSV file with a header and return its path."""
    with open(path, "w", newline="") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_csv_rows(folder):
    """Read the rows of all CSV part files under a directory using csv.DictReader."""
    parts = sorted(folder.glob("**/part-*"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]


def read_json_rows(folder):
    """Read the records of all JSON Lines part files in a directory."""
    return [
        json.loads(line)
        for part in folder.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def records(df):
    """Collect the rows as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the standard tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame matches the result of the SQL query."""
    assert_same_rows(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(pairs):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    pairs = list(pairs)
    positives, negatives = (
        [score for label, score in pairs if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )
