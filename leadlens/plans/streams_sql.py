"""DuckDB SQL for the output of each streaming job after a full table replay."""

from leadlens.plans.common_sql import (
    CONFUSION_COUNTS,
    CLASSIFICATION_METRICS,
    DISTINCT_REQUESTS,
    FEATURE_COLUMNS_SQL,
    RAW_PROSPECTS,
    NORMALIZED_PROSPECTS,
    expand_template,
)
from leadlens.plans.deliveries_sql import PARSED_LINES
from leadlens.plans.requests_sql import VALIDATE_DOMAINS
from leadlens.schema import FEATURES

STREAM_REGISTER_COUNTS = f"""{PARSED_LINES},
per_record AS (
    SELECT line_id, count(*) - count(cell) AS gaps,
           max(cell) FILTER (column_name = 'ProdTaken') AS label_text,
           max(num) FILTER (column_name = 'ProdTaken') AS label_number
    FROM cells GROUP BY line_id)
SELECT file_id, admitted, count(gaps) AS records, count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind NOT IN ('blank', 'record')) AS malformed_lines,
       count(*) FILTER (label_number = 1) AS buyers, count(gaps) - count(label_text) AS unlabeled,
       coalesce(sum(gaps), 0)::BIGINT AS missing_cells
FROM lines JOIN files USING (file_id) LEFT JOIN per_record USING (line_id) GROUP BY ALL"""

STREAM_CLEAN_PROSPECTS = f"""
SELECT row_no, customer_id, if(prod_taken IS NULL, 'unlabeled', 'labeled') AS destination, prod_taken,
       {FEATURE_COLUMNS_SQL}
FROM {NORMALIZED_PROSPECTS}"""

STREAM_UPSERT_PROSPECTS = f"""
SELECT customer_id, row_no, min(row_no) OVER (PARTITION BY customer_id) AS first_row_no, prod_taken,
       {FEATURE_COLUMNS_SQL}
FROM {RAW_PROSPECTS} QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1"""

STREAM_REQUEST_QUALITY = f"""
SELECT coalesce(submitted_at, received_at)::DATE AS request_day, count(*) AS requests,
       count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER ({expand_template('@ IS NULL', FEATURES, ' OR ')}) AS incomplete,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS late,
       count(*) - count(customer_id) AS anonymous
FROM {DISTINCT_REQUESTS} JOIN ({VALIDATE_DOMAINS}) USING (request_id) GROUP BY 1"""

STREAM_RUN_METRICS = f"""
SELECT run_id, n - tp - fp - fn - tn AS skipped_rows, tp, fp, fn, tn, {CLASSIFICATION_METRICS}
FROM (SELECT run_id, count(*) AS n, {CONFUSION_COUNTS} FROM holdout_scores GROUP BY run_id)"""
