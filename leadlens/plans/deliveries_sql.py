"""DuckDB reference SQL for the queries over delivered CSV files."""

from leadlens.plans.common_sql import (
    NA_TOKENS_SQL,
    expand_template,
    parse_double,
    recode,
    strip,
    cast_to_field_type,
)
from leadlens.schema import CSV_SPEC, REQUIRED_FIELDS

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_REQUIRED = "[" + expand_template("'@'", CSV_SPEC.required) + "]"
_NUMERIC_NAMES = expand_template(
    "'@'", (field.csv_name for field in REQUIRED_FIELDS if field.dtype != "string")
)


def _fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '({_FIELD})(,({_FIELD}))*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line} || ',', '({_FIELD}),', 1)] END"""


PARSED_LINES = f"""
WITH headers AS (SELECT file_id, {_fields('header_text')} AS raw_names FROM csv_files),
named AS (
    SELECT *, list_transform(raw_names,
        lambda n, i: coalesce(nullif({strip('n')}, ''), 'Unnamed: ' || (i - 1))) AS names
    FROM headers),
files AS (
    SELECT *, list_has_all(names, {_REQUIRED}) AS admitted
    FROM named WHERE list_unique(names) = len(names)),
file_columns AS (
    SELECT file_id, unnest(range(len(names)))::INT AS column_no, unnest(names) AS column_name,
           unnest(raw_names) AS raw_name
    FROM files),
lines AS (
    SELECT line_id, file_id, line_text, {_fields('line_text')} AS fields,
           CASE WHEN regexp_full_match(line_text, '[ \\t]*') THEN 'blank'
                WHEN names IS NULL THEN 'unknown_file'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                ELSE 'record' END AS kind
    FROM csv_lines LEFT JOIN files USING (file_id)),
cells AS (
    SELECT line_id, file_id, column_no, column_name,
           CASE WHEN fields[column_no + 1] NOT IN ({NA_TOKENS_SQL}) THEN fields[column_no + 1] END AS cell,
           {parse_double('cell')} AS num
    FROM lines JOIN file_columns USING (file_id) WHERE kind = 'record')"""

_COMPARED_RECORDS = f"""{PARSED_LINES},
compared AS (
    SELECT *, CASE WHEN bool_and(cell IS NULL OR num IS NOT NULL) OVER (PARTITION BY file_id, column_no)
                   THEN (num + 0.0)::VARCHAR ELSE cell END AS compared
    FROM cells),
records AS (
    SELECT file_id, line_id, list(compared ORDER BY column_no) AS record,
           max(cell) FILTER (column_name = 'ProdTaken') AS label_text,
           max(num) FILTER (column_name = 'ProdTaken') AS label_number,
           count(*) - count(cell) AS gaps
    FROM compared GROUP BY ALL)"""

REGISTER_CSV_FILES = f"""{_COMPARED_RECORDS},
counts AS (
    SELECT file_id, count(line_id) AS row_count, len(names)::INT AS column_count,
           (SELECT count(*) FROM lines l WHERE l.file_id = files.file_id
               AND kind IN ('bad_quoting', 'too_many_fields')) AS malformed_lines,
           count(line_id) - count(DISTINCT record) AS duplicate_rows,
           count(*) FILTER (label_number = 1) AS buyers,
           count(*) FILTER (label_number = 0) AS non_buyers,
           count(line_id) - count(label_text) AS unlabeled,
           coalesce(sum(gaps), 0)::BIGINT AS missing_cells
    FROM files LEFT JOIN records USING (file_id) WHERE admitted GROUP BY file_id, names)
SELECT file_id, admitted,
       array_to_string(list_sort([n FOR n IN {_REQUIRED} IF NOT list_contains(names, n)]), ',')
           AS missing_columns,
       array_to_string(list_sort([n FOR n IN names IF NOT list_contains({_REQUIRED}, n)]), ',')
           AS unexpected_columns,
       counts.* EXCLUDE (file_id)
FROM files LEFT JOIN counts USING (file_id)"""

PREPARE_CSV_FILES = f"""{_COMPARED_RECORDS},
variety AS (
    SELECT file_id, column_no, count(DISTINCT [{recode('column_name', strip('compared'))}]) AS n
    FROM compared WHERE line_id IN (SELECT line_id FROM records WHERE label_text IS NOT NULL)
    GROUP BY ALL),
fates AS (
    SELECT *, column_name IN ('Unnamed: 0', 'CustomerID') AS is_id,
           NOT is_id AND column_name != 'ProdTaken' AND coalesce(n, 0) <= 1 AS is_constant
    FROM file_columns LEFT JOIN variety USING (file_id, column_no)),
layouts AS (
    SELECT file_id, (count(*) FILTER (NOT is_id AND NOT is_constant))::INT AS clean_columns,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (is_id), '') AS ids,
           coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (is_constant), '') AS constants
    FROM fates GROUP BY ALL),
sizes AS (
    SELECT file_id, count(line_id) AS raw_rows, count(line_id) - count(DISTINCT record) AS duplicate_rows,
           count(DISTINCT record) FILTER (label_text IS NOT NULL) AS clean_rows
    FROM files LEFT JOIN records USING (file_id) WHERE list_contains(names, 'ProdTaken') GROUP BY ALL)
SELECT file_id, raw_rows IS NOT NULL AS prepared, raw_rows, duplicate_rows, clean_rows, clean_columns,
       ids AS removed_identifiers, constants AS constant_columns,
       4 * clean_rows // 5 AS train_rows, (clean_rows + 4) // 5 AS test_rows
FROM files LEFT JOIN (sizes JOIN layouts USING (file_id)) USING (file_id)"""

_TYPED_FIELDS = ", ".join(
    f"max({cast_to_field_type('cell', field)}) FILTER (column_name = '{field.csv_name}') AS {field.name}"
    for field in REQUIRED_FIELDS
)
CSV_SCAN = f"{PARSED_LINES} SELECT line_id, file_id, {_TYPED_FIELDS} FROM cells GROUP BY line_id, file_id"

STRICT_CSV_LOAD = f"""{PARSED_LINES},
faults AS (
    SELECT file_id, min(line_no) AS error_line, arg_min(kind, line_no) AS error_reason
    FROM (SELECT *, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no FROM lines)
    WHERE kind IN ('bad_quoting', 'too_many_fields') GROUP BY ALL),
counts AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (num = 1) AS ones
    FROM cells WHERE column_name = 'ProdTaken' GROUP BY ALL)
SELECT file_id,
       CASE WHEN names IS NULL THEN 'unreadable' WHEN error_line IS NOT NULL THEN 'broken'
            WHEN NOT admitted THEN 'missing_columns' ELSE 'loaded' END AS status,
       error_line, error_reason,
       if(status = 'loaded', coalesce(records, 0), 0) AS loaded_rows,
       if(status = 'loaded', coalesce(ones, 0), 0) AS buyers
FROM csv_files LEFT JOIN files USING (file_id) LEFT JOIN faults USING (file_id) LEFT JOIN counts USING (file_id)"""

CSV_QUARANTINE = f"""{PARSED_LINES},
spoiled AS (
    SELECT line_id, string_agg(column_name, ',' ORDER BY column_no) AS bad_columns
    FROM cells WHERE column_name IN ({_NUMERIC_NAMES}) AND cell IS NOT NULL AND num IS NULL GROUP BY ALL)
SELECT line_id, file_id, if(kind = 'record', 'not_a_number', kind) AS reason, bad_columns, line_text
FROM lines LEFT JOIN spoiled USING (line_id)
WHERE kind NOT IN ('blank', 'record') OR bad_columns IS NOT NULL"""

CSV_COLUMN_TYPES = f"""{PARSED_LINES},
types AS (
    SELECT file_id, column_no,
           CASE WHEN bool_and(cell IS NOT NULL AND regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                              AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'integer'
                WHEN bool_and(cell IS NULL OR num IS NOT NULL) THEN 'float'
                WHEN bool_and(cell IS NOT NULL AND lower(cell) IN ('true', 'false')) THEN 'boolean'
           END AS found
    FROM cells GROUP BY ALL)
SELECT file_id, column_no, column_name, coalesce(found, 'text') AS inferred_type,
       CASE WHEN column_name IN ('Unnamed: 0', 'CustomerID') THEN 'identifier'
            WHEN column_name = 'ProdTaken' THEN 'label'
            WHEN found IS NULL THEN 'categorical' ELSE 'numeric' END AS feature_role
FROM file_columns LEFT JOIN types USING (file_id, column_no)"""

MISSING_PROFILE = f"""{PARSED_LINES}
SELECT file_id, column_name, count(*) - count(cell) AS missing_count,
       missing_count / count(*) AS missing_share,
       row_number() OVER (PARTITION BY file_id ORDER BY missing_count DESC, column_no)::INT AS place
FROM cells GROUP BY file_id, column_no, column_name HAVING missing_count > 0"""

TRIM_HEADERS = f"""{PARSED_LINES}
SELECT file_id, column_no, raw_name, column_name, count(cell) AS value_count
FROM file_columns LEFT JOIN cells USING (file_id, column_no, column_name) GROUP BY ALL"""
