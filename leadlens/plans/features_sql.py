"""DuckDB SQL for the feature queries."""

from leadlens.plans.common_sql import expand_template, finite_or_null, union
from leadlens.schema import NUMERIC_FEATURES, TEXT_FEATURES

SELECT_FEATURES = f"""
SELECT lead_id, prod_taken AS label, {expand_template('@::DOUBLE AS @', NUMERIC_FEATURES)}, {expand_template('@', TEXT_FEATURES)}
FROM train_leads"""

STRATIFIED_FOLDS = """
WITH classes AS (SELECT *, min(lead_id) OVER (PARTITION BY prod_taken) AS first_id FROM train_leads),
dealt AS (SELECT prod_taken, (row_number() OVER (ORDER BY first_id, lead_id) - 1) % 3 AS fold FROM classes),
seats AS (SELECT *, row_number() OVER (PARTITION BY prod_taken ORDER BY fold) AS seat FROM dealt),
queue AS (
    SELECT lead_id, prod_taken, row_number() OVER (PARTITION BY prod_taken ORDER BY lead_id) AS seat
    FROM train_leads)
SELECT lead_id, prod_taken, fold::INT AS fold_no FROM queue JOIN seats USING (prod_taken, seat)"""

BALANCED_WEIGHTS = """
SELECT lead_id, prod_taken,
       count(*) OVER () / (count(DISTINCT prod_taken) OVER () * count(*) OVER (PARTITION BY prod_taken))
           AS weight
FROM train_leads"""

_MEDIAN_FILLED = f"""
CASE WHEN (SELECT count({finite_or_null('@')}) FROM train_leads) > 0
     THEN coalesce({finite_or_null('@')}, (SELECT median({finite_or_null('@')}) FROM train_leads)) END AS @"""
_MODE = "(SELECT @ FROM train_leads WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
_MODE_FILLED = f"CASE WHEN {_MODE} IS NOT NULL THEN coalesce(@, {_MODE}) END AS @"
_SCALED = """
(@ - (SELECT avg(@) FROM numbers WHERE split = 'train'))
    / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM numbers WHERE split = 'train') AS @"""
_TEXT_ORDER = "[" + expand_template("'@'", TEXT_FEATURES) + "]"
_NUMBER_ORDER = "[" + expand_template("'@'", NUMERIC_FEATURES) + "]"
_CATEGORIES = (
    "SELECT DISTINCT '@' AS name, @ AS category FROM train_leads WHERE @ IS NOT NULL"
)

_ENCODED = f"""
WITH leads AS (SELECT 'train' AS split, * FROM train_leads UNION ALL SELECT 'test', * FROM test_leads),
numbers AS (SELECT split, lead_id, {expand_template(_MEDIAN_FILLED, NUMERIC_FEATURES)} FROM leads),
scaled AS (SELECT split, lead_id, {expand_template(_SCALED, NUMERIC_FEATURES)} FROM numbers),
texts AS (SELECT split, lead_id, {expand_template(_MODE_FILLED, TEXT_FEATURES)} FROM leads),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({_TEXT_ORDER}, name), category) - 1)::INT AS slot
    FROM ({union(_CATEGORIES, TEXT_FEATURES)}))"""

IMPUTE_MEDIAN = f"{_ENCODED} SELECT * FROM numbers"

STANDARD_SCALE = f"{_ENCODED} SELECT * FROM scaled"

IMPUTE_MODE = f"{_ENCODED} SELECT * FROM texts"

_REQUEST_CELLS = union(
    "SELECT request_id, '@' AS name, @ AS category FROM requests", TEXT_FEATURES
)
ONE_HOT = f"""{_ENCODED},
requests AS (SELECT DISTINCT request_id, {expand_template(_MODE_FILLED, TEXT_FEATURES)} FROM score_requests)
SELECT request_id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM ({_REQUEST_CELLS}) LEFT JOIN vocabulary USING (name, category) GROUP BY request_id"""

_NUMBER_CELLS = union(
    "SELECT split, lead_id, '@' AS name, @ AS x FROM scaled", NUMERIC_FEATURES
)
_TEXT_CELLS = union(
    "SELECT split, lead_id, '@' AS name, @ AS category FROM texts", TEXT_FEATURES
)
ASSEMBLE_FEATURES = f"""{_ENCODED},
cells AS (SELECT * FROM ({_NUMBER_CELLS}) WHERE x IS NOT NULL)
SELECT split, lead_id, (dense_rank() OVER (ORDER BY list_position({_NUMBER_ORDER}, name)) - 1)::INT AS slot,
       name AS slot_name, x AS slot_value
FROM cells
UNION ALL
SELECT split, lead_id, (slot + (SELECT count(DISTINCT name) FROM cells))::INT, name || '=' || category, 1
FROM ({_TEXT_CELLS}) JOIN vocabulary USING (name, category)"""

_NUMBER_STATS = f"""
SELECT fold_no, '@' AS column_name, count(lead_id) AS fit_rows, max(fill) AS fill_number,
       avg(coalesce(x, fill)) AS mean, stddev_pop(coalesce(x, fill)) AS std,
       NULL::VARCHAR AS fill_text, NULL::BIGINT AS categories
FROM (SELECT fold_no, lead_id, {finite_or_null('@')} AS x, median(x) OVER (PARTITION BY fold_no) AS fill FROM outside)
GROUP BY fold_no"""
_TEXT_STATS = """
SELECT fold_no, '@', sum(n)::BIGINT, NULL, NULL, NULL,
       first(@ ORDER BY n DESC, @) FILTER (@ IS NOT NULL), nullif(count(@), 0)
FROM (SELECT fold_no, @, count(lead_id) AS n FROM outside GROUP BY ALL) GROUP BY fold_no"""
FOLD_FEATURE_STATS = f"""
WITH folded AS (SELECT t.*, f.fold_no AS own_fold FROM train_leads t JOIN ({STRATIFIED_FOLDS}) f USING (lead_id)),
outside AS (SELECT * FROM (VALUES (0), (1), (2)) folds(fold_no) LEFT JOIN folded ON own_fold != fold_no)
{union(_NUMBER_STATS, NUMERIC_FEATURES)} UNION ALL {union(_TEXT_STATS, TEXT_FEATURES)}"""
