"""Parse raw CSV lines into records, column profiles and typed rows.

All input files are processed together, with each line parsed against its own file's header, so
one large file parallelizes across the cluster as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadlens.functions import numbers
from leadlens.functions.csv_line import is_blank, split_fields
from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    is_in,
    window_clause,
    quoted,
)
from leadlens.functions.text import is_na_token, na_to_null, strip_whitespace
from leadlens.operators.joins import lookup_join
from leadlens.runtime import stage
from leadlens.schema import CSV_SPEC, REQUIRED_FIELDS, Field, TableSpec

IS_RECORD = "kind = 'record'"
IS_MALFORMED = "kind IN ('bad_quoting', 'too_many_fields')"


def parse_headers(headers_df: DataFrame) -> DataFrame:
    """Parse headers into (file_id, raw_names, names), trimming names and using `Unnamed: i` for empty ones.

    Files whose header has invalid quoting or duplicate names are unreadable and are filtered out.
    """
    name_expr = (
        f"coalesce(nullif({strip_whitespace('raw')}, ''), concat('Unnamed: ', i))"
    )
    return (
        headers_df.selectExpr("file_id", f"{split_fields('header_text')} AS raw_names")
        .selectExpr("*", f"transform(raw_names, (raw, i) -> {name_expr}) AS names")
        .filter("array_size(array_distinct(names)) = array_size(names)")
    )


def find_unreadable_files(headers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the file_id and header_text of the files rejected by `parse_headers`."""
    return headers_df.join(parsed_df, "file_id", "anti").select(
        "file_id", "header_text"
    )


def check_headers(files_df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Validate headers, adding `admitted` and the sorted, comma-separated missing_columns and unexpected_columns."""
    missing_expr = f"array_except({literal(required_columns)}, names)"
    unexpected_expr = f"array_except(names, {literal(required_columns)})"
    return files_df.selectExpr(
        "*",
        f"size({missing_expr}) = 0 AS admitted",
        f"array_join(sort_array({missing_expr}), ',') AS missing_columns",
        f"array_join(sort_array({unexpected_expr}), ',') AS unexpected_columns",
    )


def classify_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add `kind`, `fields` and the columns of `files_df` (from `parse_headers`) to each line.

    `kind` is blank, unknown_file, bad_quoting, too_many_fields or record. Short records are
    padded to the header's width with empty strings, which count as missing values.
    """
    split_df = lines_df.selectExpr("*", f"{split_fields('line_text')} AS fields")
    joined_df = lookup_join(
        split_df, files_df.selectExpr("*", "size(names) AS width"), ["file_id"]
    )
    kind_expr = f"""CASE WHEN {is_blank('line_text')} THEN 'blank'
                    WHEN width IS NULL THEN 'unknown_file'
                    WHEN fields IS NULL THEN 'bad_quoting'
                    WHEN size(fields) > width THEN 'too_many_fields'
                    ELSE 'record' END"""
    padded_fields_expr = "IF(size(fields) < width, concat(fields, array_repeat('', width - size(fields))), fields)"
    return with_sql_columns(
        joined_df, {"kind": kind_expr, "fields": padded_fields_expr}
    )


def stage_lines(classified_df: DataFrame) -> DataFrame:
    """Stage classified lines for reuse, keeping the fields of records and the raw text of malformed lines."""
    payload_exprs = [
        f"IF({IS_RECORD}, fields, NULL) AS fields",
        f"IF({IS_MALFORMED}, line_text, NULL) AS line_text",
    ]
    return stage(
        classified_df.filter(f"{IS_RECORD} OR {IS_MALFORMED}").selectExpr(
            *_lineage_columns(classified_df), "kind", *payload_exprs
        )
    )


def _lineage_columns(lines_df: DataFrame) -> list[str]:
    """Return the available lineage columns, which trace a line back to its source."""
    return [
        name
        for name in ("line_id", "file_id", "source_file", "line_no")
        if name in lines_df.columns
    ]


def get_malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their rejection reason."""
    return classified_df.filter(IS_MALFORMED).selectExpr(
        *_lineage_columns(classified_df), "kind AS reason", "line_text"
    )


def position_of(name: str) -> str:
    """Return a SQL expression for the zero-based index of `name` in the `names` column, or -1 if absent."""
    return f"int(array_position(names, {literal(name)})) - 1"


def missing_count_expr(fields_expr: str) -> str:
    """Return a SQL expression that counts a record's missing fields."""
    return f"size(filter({fields_expr}, f -> {is_na_token('f')}))"


def profile_columns(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return column_name, records, missing_count and inferred_type per file_id and column_no."""
    stats_df = (
        records_df.selectExpr(
            "file_id", "posexplode_outer(fields) AS (column_no, field)"
        )
        .groupBy("file_id", "column_no")
        .agg(
            *aliased_columns(
                records="count(*)",
                missing_count=f"count_if({is_na_token('field')})",
                kinds=f"bit_or({numbers.field_kind('field')})",
            )
        )
    )
    columns_df = files_df.selectExpr(
        "file_id", "posexplode(names) AS (column_no, column_name)"
    )
    return columns_df.join(stats_df, ["file_id", "column_no"], "left").selectExpr(
        "file_id",
        "column_no",
        "column_name",
        "coalesce(records, 0) AS records",
        "coalesce(missing_count, 0) AS missing_count",
        f"{numbers.inferred_type('kinds')} AS inferred_type",
    )


def infer_column_roles(profile_df: DataFrame, spec: TableSpec = CSV_SPEC) -> DataFrame:
    """Return the inferred type and training role of each profiled column."""
    role_expr = f"""CASE WHEN {is_in('column_name', spec.identifiers)} THEN 'identifier'
                    WHEN column_name = {literal(spec.label)} THEN 'label'
                    WHEN inferred_type = 'text' THEN 'categorical'
                    ELSE 'numeric' END"""
    return profile_df.selectExpr(
        "file_id",
        "column_no",
        "column_name",
        "inferred_type",
        f"{role_expr} AS feature_role",
    )


def rank_columns_by_missing(profile_df: DataFrame) -> DataFrame:
    """Rank the columns with missing values within each file, highest missing_count first."""
    return profile_df.filter("missing_count > 0").selectExpr(
        "file_id",
        "column_name",
        "missing_count",
        "missing_count / records AS missing_share",
        f"row_number() {window_clause(['file_id'], ['missing_count DESC', 'column_no'])} AS place",
    )


def collect_in_header_order(value_expr: str, condition: str = "true") -> str:
    """Return a SQL aggregate over a file's columns that collects values matching `condition` in column_no order."""
    entry_expr = f"IF({condition}, struct(column_no, {value_expr} AS value), NULL)"
    return f"sort_array(collect_list({entry_expr})).value"


def deduplicate_records(records_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Deduplicate into (file_id, fields, copies), comparing numeric columns by value and others by exact text.

    Values are normalized: '35' and '35.0' are equal, and missing values become empty strings.
    """
    types_df = profile_df.groupBy("file_id").agg(
        *aliased_columns(types=collect_in_header_order("inferred_type"))
    )
    normalized_expr = f"""CASE WHEN {is_na_token('f')} THEN ''
                        WHEN t = 'integer' THEN string(bigint(f))
                        WHEN t = 'float' THEN string(double(f) + 0D)
                        ELSE f END"""
    return (
        lookup_join(records_df.select("file_id", "fields"), types_df, ["file_id"])
        .selectExpr(
            "file_id", f"zip_with(fields, types, (f, t) -> {normalized_expr}) AS fields"
        )
        .groupBy("file_id", "fields")
        .agg(*aliased_columns(copies="count(*)"))
    )


def parse_columns(
    df: DataFrame, text_exprs: Mapping[Field, str], keep_columns: Sequence[str]
) -> DataFrame:
    """Select `keep_columns` and one typed column per field, parsed from its text expression.

    Numeric values are null unless the text is a number that fits the target type. They are
    parsed in a single array transform, because per-column expressions would make the generated
    code exceed the JVM's method size limit for compilation.
    """
    numeric_fields = [field for field in text_exprs if field.dtype != "string"]
    numeric_exprs = {
        field: numbers.narrow_number(
            f"get(_numbers, {i})", f"get(_digits, {i})", field.dtype
        )
        for i, field in enumerate(numeric_fields)
    }
    return (
        df.selectExpr(
            "*",
            f"CAST(array({', '.join(text_exprs[f] for f in numeric_fields)}) AS array<string>) AS _digits",
        )
        .selectExpr(
            *map(quoted, keep_columns),
            *(
                f"{expr} AS {quoted(field.name)}"
                for field, expr in text_exprs.items()
                if field not in numeric_exprs
            ),
            "_digits",
            f"transform(_digits, text -> {numbers.decimal_to_double('text')}) AS _numbers",
        )
        .selectExpr(
            *map(quoted, keep_columns),
            *(
                f"{numeric_exprs.get(f, quoted(f.name))} AS {quoted(f.name)}"
                for f in text_exprs
            ),
        )
    )


def with_header_positions(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `positions`, the header index of each of `columns`, computed once per file."""
    return files_df.selectExpr(
        "*", f"array({', '.join(map(position_of, columns))}) AS positions"
    )


def parse_typed_records(
    classified_df: DataFrame, fields: Sequence[Field] = REQUIRED_FIELDS
) -> DataFrame:
    """Parse each record into a typed row. Requires a `positions` column for the fields' CSV names."""
    text_exprs = {
        field: na_to_null(f"get(fields, positions[{i}])")
        for i, field in enumerate(fields)
    }
    return parse_columns(
        classified_df.filter(IS_RECORD), text_exprs, _lineage_columns(classified_df)
    )


def find_invalid_lines(
    classified_df: DataFrame, fields: Sequence[Field] = REQUIRED_FIELDS
) -> DataFrame:
    """Return lines that would fail a load or cause a numeric column to be inferred as text, with the reason."""
    is_numeric_column = is_in(
        "n", [field.csv_name for field in fields if field.dtype != "string"]
    )
    is_invalid_number = f"{is_numeric_column} AND NOT {numbers.is_number('fields[i]')} AND NOT {is_na_token('fields[i]')}"
    errors_expr = f"""CASE kind WHEN 'blank' THEN NULL
                           WHEN 'record' THEN nullif(array_join(filter(names, (n, i) -> {is_invalid_number}), ','), '')
                           ELSE '' END"""
    return (
        classified_df.selectExpr("*", f"{errors_expr} AS faults")
        .filter("faults IS NOT NULL")
        .selectExpr(
            "line_id",
            "file_id",
            f"IF({IS_RECORD}, 'not_a_number', kind) AS reason",
            f"IF({IS_RECORD}, faults, NULL) AS bad_columns",
            "line_text",
        )
    )


def count_lines(classified_df: DataFrame, label_col: str = CSV_SPEC.label) -> DataFrame:
    """Count lines by kind, buyers, unlabeled records and missing cells for each file from `check_headers`."""
    label_expr = f"coalesce(get(fields, {position_of(label_col)}), '')"
    return (
        classified_df.filter("width IS NOT NULL")
        .groupBy("file_id", "admitted")
        .agg(
            *aliased_columns(
                records=f"count_if({IS_RECORD})",
                blank_lines="count_if(kind = 'blank')",
                malformed_lines=f"count_if({IS_MALFORMED})",
                buyers=f"count_if({IS_RECORD} AND {numbers.decimal_to_double(label_expr)} = 1)",
                unlabeled=f"count_if({IS_RECORD} AND {is_na_token(label_expr)})",
                missing_cells=f"sum(IF({IS_RECORD}, {missing_count_expr('fields')}, 0))",
            )
        )
    )
