"""DuckDB SQL for the queries that profile, clean and split the raw customer table."""

from leadlens.plans.common_sql import (
    CLEAN_PROSPECTS,
    FEATURE_COLUMNS_SQL,
    NA_TOKENS_SQL,
    PROSPECT_TEXT_COLUMNS,
    PROSPECT_VALUE_COLUMNS,
    RAW_PROSPECTS,
    expand_template,
    recode,
    strip,
    union,
)
from leadlens.schema import TEXT_FEATURES

_DISTINCT_ROWS = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {RAW_PROSPECTS}))"
_NA_AS_NULL = f"CASE WHEN @ NOT IN ({NA_TOKENS_SQL}) THEN @ END AS @"

TABLE_SHAPE = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE prospects))::INT AS column_count
FROM prospects"""

DUPLICATE_COUNT = f"""
SELECT count(*) AS row_count, count(*) - {_DISTINCT_ROWS} AS duplicate_rows FROM prospects"""

REGISTER_TABLE = f"""
SELECT count(*) AS row_count, 24 AS column_count, 'campaign,newsletter,referral_code,row_no' AS unexpected_columns,
       count(*) - {_DISTINCT_ROWS} AS duplicate_rows,
       {expand_template('count(*) - count(@)', PROSPECT_VALUE_COLUMNS, ' + ')} AS missing_cells
FROM {RAW_PROSPECTS}"""

CLASS_DISTRIBUTION = f"""
SELECT prod_taken, count(*) AS row_count, count(DISTINCT p) AS distinct_rows,
       count(DISTINCT customer_id) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM {RAW_PROSPECTS} p GROUP BY prod_taken"""

DEDUPLICATE = f"SELECT *, count(*) AS copies FROM {RAW_PROSPECTS} GROUP BY ALL"

DROP_IDENTIFIERS = "SELECT * EXCLUDE (row_no, customer_id) FROM prospects"

DROP_UNLABELED = "SELECT * FROM prospects WHERE prod_taken IS NOT NULL"

TRIM_STRINGS = f"SELECT row_no, {expand_template(strip('@') + ' AS @', TEXT_FEATURES)} FROM prospects"

_RECODED = expand_template(recode("'@'", "@") + " AS @", ["gender", "marital_status"])
RECODE_VALUES = f"SELECT row_no, {_RECODED} FROM prospects"

CLEAN_TABLE = f"SELECT row_no, prod_taken, {FEATURE_COLUMNS_SQL} FROM {CLEAN_PROSPECTS}"

CSV_ROUND_TRIP = f"SELECT * REPLACE ({expand_template(_NA_AS_NULL, PROSPECT_TEXT_COLUMNS)}) FROM {RAW_PROSPECTS}"

CSV_SINK = f"SELECT * REPLACE ({expand_template(_NA_AS_NULL, TEXT_FEATURES)}) FROM ({CLEAN_TABLE})"

_COLUMN_VARIETY = """
SELECT '@' AS column_name, count(*) - count(@) AS missing_count, count(DISTINCT [@]) AS distinct_values
FROM clean"""
CONSTANT_COLUMNS = f"""
WITH clean AS {CLEAN_PROSPECTS}
SELECT *, distinct_values <= 1 AND column_name != 'prod_taken' AS dropped
FROM ({union(_COLUMN_VARIETY, PROSPECT_VALUE_COLUMNS)})"""

_SPELLINGS = """
SELECT '@' AS column_name, @ AS raw_value, count(DISTINCT row_no) AS row_count
FROM prospects WHERE @ IS NOT NULL GROUP BY ALL"""
CATEGORY_SPELLINGS = f"""
WITH spellings AS (SELECT *, {strip('raw_value')} AS bare FROM ({union(_SPELLINGS, TEXT_FEATURES)}))
SELECT column_name, raw_value, {recode('column_name', 'bare')} AS clean_value,
       bare != raw_value AS trimmed, clean_value != bare AS recoded,
       coalesce(list_contains(allowed_texts, clean_value), true) AS on_form, row_count
FROM spellings LEFT JOIN form_fields USING (column_name)"""

_SEGMENTS = union(
    "SELECT '@' AS column_name, @::VARCHAR AS segment, prod_taken FROM clean",
    (*TEXT_FEATURES, "city_tier", "passport", "own_car"),
)
CONVERSION_BY_SEGMENT = f"""
WITH clean AS {CLEAN_PROSPECTS}
SELECT column_name, segment, count(*) AS row_count, count(*) FILTER (prod_taken = 1) AS buyers,
       buyers / row_count AS purchase_rate,
       purchase_rate / (SELECT nullif(avg((prod_taken = 1)::INT), 0) FROM clean) AS lift
FROM ({_SEGMENTS}) GROUP BY column_name, segment"""

DECODE_LABELS = """
SELECT DISTINCT row_no, customer_id, if(passport = 1, 'Yes', 'No') AS has_passport,
       if(own_car = 1, 'Yes', 'No') AS owns_car,
       CASE prod_taken WHEN 1 THEN 'Purchased' WHEN 0 THEN 'Not Purchased' END AS outcome
FROM prospects"""

PREPARATION_SUMMARY = """
WITH classes AS (
    SELECT prod_taken, count(DISTINCT row_no) AS size, sum(count(DISTINCT row_no)) OVER () AS n
    FROM prospects WHERE prod_taken IS NOT NULL GROUP BY prod_taken),
claims AS (SELECT *, 4 * n // 5 AS t, t * size // n AS quota, t * size % n AS remainder FROM classes),
quotas AS (
    SELECT prod_taken, size, quota + (row_number() OVER (ORDER BY remainder DESC, prod_taken)
                                      <= t - sum(quota) OVER ())::INT AS train
    FROM claims)
SELECT 'train' AS split, prod_taken, train::BIGINT AS row_count FROM quotas WHERE train > 0
UNION ALL SELECT 'test', prod_taken, (size - train)::BIGINT FROM quotas WHERE size > train"""

PREPARE_TRAIN_TEST = f"""
WITH sizes AS ({PREPARATION_SUMMARY}), profile AS ({CONSTANT_COLUMNS})
SELECT (SELECT count(*) FROM prospects) AS raw_rows, 24 AS raw_columns,
       (SELECT count(*) FROM prospects) - {_DISTINCT_ROWS} AS duplicate_rows,
       (SELECT count(DISTINCT row_no) FROM prospects WHERE prod_taken IS NULL) AS unlabeled_rows,
       coalesce(sum(row_count), 0)::BIGINT AS clean_rows,
       (SELECT count(*) FROM profile WHERE NOT dropped)::INT AS clean_columns,
       (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM profile WHERE dropped)
           AS constant_columns,
       coalesce(sum(row_count) FILTER (split = 'train'), 0)::BIGINT AS train_rows,
       coalesce(sum(row_count) FILTER (split = 'test'), 0)::BIGINT AS test_rows,
       coalesce(sum(row_count) FILTER (split = 'train' AND prod_taken = 1), 0)::BIGINT AS train_buyers,
       coalesce(sum(row_count) FILTER (split = 'test' AND prod_taken = 1), 0)::BIGINT AS test_buyers
FROM sizes"""
