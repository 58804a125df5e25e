"""DuckDB SQL for the queries that validate and monitor scoring requests."""

from leadlens.plans.common_sql import (
    DISTINCT_REQUESTS,
    NAN_AS_NULL,
    breaks,
    finite_or_null,
    cast_to_field_type,
    union,
)
from leadlens.schema import FEATURE_FIELDS, FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_TYPED_ANSWERS = ", ".join(
    f"max({cast_to_field_type('answer', field)}) FILTER (column_name = '{field.name}') AS {field.name}"
    for field in FEATURE_FIELDS
)
CONFORM_RECORDS = f"""
WITH matched AS (
    SELECT post_id, column_name, default_text,
           [a.field_text FOR a IN answers IF a.field_name = form_fields.field_name] AS given
    FROM form_posts LEFT JOIN form_fields ON true),
answered AS (SELECT *, if(len(given) > 0, given[-1], default_text) AS answer FROM matched)
SELECT post_id, {_TYPED_ANSWERS} FROM answered GROUP BY post_id"""


def _field_validation_sql(table: str, key: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {key}, {position} AS place, '{name}' AS name, {name}::VARCHAR AS shown,
                   {'NULL' if name in TEXT_FEATURES else name}::DOUBLE AS x, {breaks(name)} AS broken
            FROM {table} LEFT JOIN form_fields rule ON rule.column_name = '{name}'"""
        for position, name in enumerate(FEATURES)
    )


VALIDATE_DOMAINS = f"""
WITH requests AS {DISTINCT_REQUESTS}
SELECT request_id, NOT bool_or(broken) AS valid, (count(*) FILTER (broken))::INT AS broken_count,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (broken), '') AS broken_fields
FROM ({_field_validation_sql('requests', 'request_id')}) GROUP BY request_id"""

FORM_COVERAGE = f"""
WITH sources AS (
    SELECT 'train_leads' AS source, * REPLACE ({NAN_AS_NULL}) FROM train_leads
    UNION ALL BY NAME SELECT 'score_requests' AS source, * FROM {DISTINCT_REQUESTS}),
grid AS (
    SELECT source, unnest({list(FEATURES)}) AS name
    FROM (VALUES ('train_leads'), ('score_requests')) tables(source))
SELECT source, name AS column_name, count(place) AS row_count, count(place) - count(shown) AS missing_count,
       count(*) FILTER (broken) AS broken_count, count(DISTINCT shown) FILTER (broken) AS broken_values,
       min(x) AS lowest, max(x) AS highest
FROM grid LEFT JOIN ({_field_validation_sql('sources', 'source')}) USING (source, name) GROUP BY ALL"""

_UNSEEN = """
SELECT '@' AS column_name, @ AS category, count(DISTINCT request_id) AS requests,
       count(DISTINCT customer_id) AS customers,
       min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM score_requests ANTI JOIN train_leads USING (@) WHERE @ IS NOT NULL GROUP BY @"""
UNSEEN_CATEGORIES = union(_UNSEEN, TEXT_FEATURES)

_NUMBERS = union(
    f"SELECT month, '@' AS name, {finite_or_null('@')} AS x FROM samples",
    NUMERIC_FEATURES,
)
_TEXT_BINS = """
SELECT month, '@', CASE WHEN @ IS NULL THEN 'missing' WHEN @ IN (SELECT @ FROM train_leads) THEN '=' || @
                        ELSE 'other' END
FROM samples"""
FEATURE_DRIFT = f"""
WITH samples AS (
    SELECT 'train' AS month, * FROM train_leads
    UNION ALL BY NAME SELECT strftime(received_at, '%Y-%m') AS month, * FROM {DISTINCT_REQUESTS}),
numbers AS ({_NUMBERS}),
ordered AS (SELECT name, list(x ORDER BY x) AS xs FROM numbers WHERE month = 'train' AND x IS NOT NULL GROUP BY name),
deciles AS (SELECT name, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM ordered),
binned AS (
    SELECT month, name, if(x IS NULL, 'missing', coalesce(len([e FOR e IN edges IF e < x]), 0)::VARCHAR) AS bin
    FROM numbers LEFT JOIN deciles USING (name)
    UNION ALL {union(_TEXT_BINS, TEXT_FEATURES)}),
counts AS (SELECT month, name, bin, count(*) AS n FROM binned GROUP BY ALL),
shares AS (
    SELECT month, name, bin, total, greatest(coalesce(n, 0) / total, 0.0001) AS share
    FROM (SELECT month, count(*) AS total FROM samples GROUP BY month)
    JOIN (SELECT DISTINCT name, bin FROM counts) ON true LEFT JOIN counts USING (month, name, bin))
SELECT a.month, name AS column_name, a.total AS requests, sum((a.share - e.share) * ln(a.share / e.share)) AS psi
FROM shares a JOIN shares e USING (name, bin) WHERE a.month != 'train' AND e.month = 'train' GROUP BY ALL"""

REQUEST_CONVERSION = """
WITH outcomes AS (
    SELECT customer_id, arg_max(prod_taken, row_no) AS outcome
    FROM prospects WHERE prod_taken IN (0, 1) GROUP BY customer_id)
SELECT strftime(received_at, '%Y-%m') AS month, product_pitched, count(DISTINCT request_id) AS requests,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (outcome IS NOT NULL) AS decided_customers,
       count(DISTINCT customer_id) FILTER (outcome = 1) AS buyers,
       buyers / nullif(decided_customers, 0) AS conversion
FROM score_requests LEFT JOIN outcomes USING (customer_id) GROUP BY 1, 2"""
