"""Prepare multiple CSV files in one job, each with its own schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.csv_line import join_fields
from leadlens.functions.numbers import decimal_to_double
from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    is_in,
    window_clause,
)
from leadlens.functions.text import replace_synonyms, strip_whitespace
from leadlens.jobs.prepare import SPLITS
from leadlens.operators import parsing
from leadlens.operators.joins import lookup_join
from leadlens.operators.profiling import MAX_CLASSES
from leadlens.operators.splitting import (
    SHUFFLE_ORDER_COLS,
    split_shuffled,
    with_shuffle_order,
)
from leadlens.runtime import run_concurrently, map_concurrently, materialize
from leadlens.schema import CSV_SPEC, SEED, TableSpec
from leadlens.sources.deliveries import Deliveries, read_deliveries, write_deliveries
from leadlens.sources.tables import write_report, write_table


def prepare_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    spec: TableSpec = CSV_SPEC,
    seed: int = SEED,
    binary_label: bool = False,
) -> DataFrame:
    """Clean, prune and split each file under `input_path` independently, and return the summary.

    Under `output`, this writes `train` and `test` (a CSV directory per file_id), `quarantine`,
    `label_counts` (for every label in every split) and `summary` (a JSON record per file, including
    the counts of its MAX_CLASSES most frequent labels). Files without the label column are rejected,
    and `unreadable` lists those rejected for a malformed header. With `binary_label`, labels other
    than the numbers 0 and 1 are treated as missing.
    """
    deliveries = read_deliveries(spark, input_path)
    headers = parsing.parse_headers(deliveries.headers)
    headers = materialize(
        headers.selectExpr(
            "file_id", "names", f"{parsing.position_of(spec.label)} AS label_at"
        )
    )
    valid_headers = headers.filter("label_at >= 0")
    lines = parsing.stage_lines(parsing.classify_lines(deliveries.lines, valid_headers))
    records = lines.filter(parsing.IS_RECORD)

    def clean_records() -> DataFrame:
        deduped = parsing.deduplicate_records(
            records, parsing.profile_columns(records, valid_headers)
        )
        return materialize(
            _clean_fields(
                with_shuffle_order(deduped, ["fields"], seed),
                valid_headers,
                spec,
                binary_label,
            )
        )

    cleaned, *_ = run_concurrently(
        spark,
        clean_records,
        lambda: write_table(parsing.get_malformed_lines(lines), f"{output}/quarantine"),
        lambda: write_report(
            parsing.find_unreadable_files(deliveries.headers, headers),
            f"{output}/unreadable",
        ),
    )
    labelled = cleaned.filter("label IS NOT NULL")
    column_selections, split_records = run_concurrently(
        spark,
        lambda: materialize(_choose_columns(labelled, valid_headers, spec)),
        lambda: split_shuffled(labelled, "label", by=["file_id"]),
    )
    output_lines = lookup_join(
        split_records, column_selections.select("file_id", "kept"), ["file_id"]
    ).selectExpr(
        "file_id",
        "split",
        f"{SHUFFLE_ORDER_COLS[0]} AS line_id",
        f"{join_fields('transform(kept, i -> fields[i])')} AS line_text",
    )
    output_headers = column_selections.selectExpr(
        "file_id", f"{join_fields('kept_names')} AS header_text"
    )

    def write_split(name: str) -> None:
        write_deliveries(
            Deliveries(output_headers, output_lines.filter(f"split = '{name}'")),
            f"{output}/{name}",
        )

    def write_reports() -> DataFrame:
        label_counts = split_records.groupBy("file_id", "split", "label").agg(
            *aliased_columns(row_count="count(*)")
        )
        label_counts = write_report(label_counts, f"{output}/label_counts")
        return write_report(
            _build_summary(headers, column_selections, cleaned, label_counts),
            f"{output}/summary",
        )

    summary, _ = run_concurrently(
        spark, write_reports, lambda: map_concurrently(spark, write_split, SPLITS)
    )
    return summary


def _clean_fields(
    records: DataFrame, headers: DataFrame, spec: TableSpec, binary_label: bool
) -> DataFrame:
    """Trim fields, replace synonyms and extract the label. Empty fields become null; whitespace-only ones do not."""
    synonym_cases = " ".join(
        f"WHEN {literal(n)} THEN {replace_synonyms('f', s)}"
        for n, s in spec.synonyms.items()
    )
    fields_expr = f"transform(fields, f -> IF(f = '', NULL, {strip_whitespace('f')}))"
    if synonym_cases:
        fields_expr = f"zip_with({fields_expr}, names, (f, n) -> CASE n {synonym_cases} ELSE f END)"
    cleaned = lookup_join(records, headers, ["file_id"]).selectExpr(
        "file_id", "copies", *SHUFFLE_ORDER_COLS, "label_at", f"{fields_expr} AS fields"
    )
    label_expr = "fields[label_at]"
    if binary_label:
        label_expr = (
            f"CASE {decimal_to_double(label_expr)} WHEN 0 THEN '0' WHEN 1 THEN '1' END"
        )
    return cleaned.selectExpr("* EXCEPT (label_at)", f"{label_expr} AS label")


def _choose_columns(
    labelled: DataFrame, headers: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return, per file, the positions and names of retained columns and the names of dropped columns."""
    # min/max on strings would make Spark sort all cells; using two 64-bit hashes avoids the sort.
    hashes = [f"xxhash64({salt}, field, isnull(field))" for salt in (1, 2)]
    column_stats = (
        labelled.selectExpr("file_id", "posexplode(fields) AS (column_no, field)")
        .groupBy("file_id", "column_no")
        .agg(
            *aliased_columns(
                varies=" OR ".join(
                    f"min({hash_expr}) < max({hash_expr})" for hash_expr in hashes
                )
            )
        )
    )
    category_expr = f"""CASE WHEN {is_in('name', spec.identifiers)} THEN 'identifier'
                    WHEN varies OR name = {literal(spec.label)} THEN 'kept'
                    ELSE 'constant' END"""
    return (
        headers.selectExpr("file_id", "posexplode(names) AS (column_no, name)")
        .join(column_stats, ["file_id", "column_no"], "left")
        .selectExpr("*", f"{category_expr} AS fate")
        .groupBy("file_id")
        .agg(
            *aliased_columns(
                kept=parsing.collect_in_header_order("column_no", "fate = 'kept'"),
                kept_names=parsing.collect_in_header_order("name", "fate = 'kept'"),
                removed_identifiers=parsing.collect_in_header_order(
                    "name", "fate = 'identifier'"
                ),
                constant_columns=parsing.collect_in_header_order(
                    "name", "fate = 'constant'"
                ),
            )
        )
    )


def _build_summary(
    headers: DataFrame,
    column_selections: DataFrame,
    cleaned: DataFrame,
    label_counts: DataFrame,
) -> DataFrame:
    raw_counts = cleaned.groupBy("file_id").agg(
        *aliased_columns(raw="sum(copies)", repeats="sum(copies - 1)")
    )
    split_size_exprs = {
        name: f"sum(IF(split = '{name}', row_count, 0))" for name in SPLITS
    }
    split_sizes = label_counts.groupBy("file_id").agg(
        *aliased_columns(**split_size_exprs)
    )
    rank_expr = f"row_number() {window_clause(['file_id', 'split'], ['row_count DESC', 'label'])}"
    counts_expr = "map_from_entries(sort_array(collect_list(IF(split = '{}', struct(label, row_count), NULL))))".format
    top_labels = (
        with_sql_columns(label_counts, {"place": rank_expr})
        .filter(f"place <= {MAX_CLASSES}")
        .groupBy("file_id")
        .agg(
            *aliased_columns(**{f"{name}_labels": counts_expr(name) for name in SPLITS})
        )
    )

    def shape_expr(row_count_expr: str, columns_expr: str) -> str:
        return f"IF(label_at >= 0, array(coalesce({row_count_expr}, 0), size({columns_expr})), NULL)"

    return (
        headers.join(column_selections, "file_id", "left")
        .join(raw_counts, "file_id", "left")
        .join(split_sizes, "file_id", "left")
        .join(top_labels, "file_id", "left")
        .selectExpr(
            "file_id",
            "label_at >= 0 AS prepared",
            f"{shape_expr('raw', 'names')} AS raw_shape",
            f"{shape_expr('train + test', 'kept')} AS clean_shape",
            *(f"{shape_expr(name, 'kept')} AS {name}_shape" for name in SPLITS),
            "IF(label_at >= 0, coalesce(repeats, 0), NULL) AS duplicate_rows",
            "removed_identifiers",
            "constant_columns",
            *(f"{name}_labels" for name in SPLITS),
        )
    )
