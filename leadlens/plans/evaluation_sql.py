"""DuckDB reference SQL for the queries that evaluate past training runs."""

from leadlens.plans.common_sql import (
    CONFUSION_COUNTS,
    CLASSIFICATION_METRICS,
    IS_PROBABILITY,
    NORMALIZED_PROSPECTS,
    union,
)
from leadlens.plans.searches_sql import BEST_CANDIDATES
from leadlens.schema import TEXT_FEATURES

_USABLE = f"WITH usable AS (FROM holdout_scores WHERE prod_taken IN (0, 1) AND {IS_PROBABILITY})"


def _build_metrics_sql(scores_table: str, group_keys: str) -> str:
    """Build a subquery of all metrics per group, deriving AUC from the Mann-Whitney statistic of mid-ranks."""
    return f"""(
    SELECT *, {CLASSIFICATION_METRICS},
           (rank_sum - buyers * (buyers + 1) / 2) / nullif(buyers * (row_count - buyers), 0) AS roc_auc
    FROM (SELECT {group_keys}, {CONFUSION_COUNTS}, count(*) AS row_count, sum(prod_taken)::BIGINT AS buyers,
                 sum(mid_rank * prod_taken) AS rank_sum
          FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
                FROM {scores_table} WINDOW w AS (PARTITION BY {group_keys} ORDER BY probability))
          GROUP BY {group_keys}))"""


_RUNS = f"{_USABLE}, runs AS {_build_metrics_sql('usable', 'run_id')}"

ACCURACY = f"{_RUNS} SELECT run_id, accuracy FROM runs"

PRECISION = f'{_RUNS} SELECT run_id, "precision" FROM runs'

RECALL = f"{_RUNS} SELECT run_id, recall FROM runs"

F1_SCORE = f"{_RUNS} SELECT run_id, f1_score FROM runs"

ROC_AUC = f"{_RUNS} SELECT run_id, roc_auc FROM runs"

REPORT_SINK = f'{_RUNS} SELECT run_id, tp, fp, fn, tn, accuracy, "precision", recall, f1_score FROM runs'

EVALUATION_REPORTS = f"""{_RUNS}
SELECT run_id, coalesce(row_count, 0) AS scored_rows, coalesce(buyers, 0) AS buyers, {CLASSIFICATION_METRICS}, roc_auc
FROM model_runs LEFT JOIN runs USING (run_id)"""

CAMPAIGN_PRIORITY = f"""
SELECT score_id, run_id, customer_id, (p > 0.5)::INT AS prediction,
       CASE WHEN p > 0.5 THEN 'high' WHEN p <= 0.5 THEN 'low' END AS priority,
       printf('%.1f%%', abs(p) * 100) AS percent_text
FROM (SELECT *, CASE WHEN {IS_PROBABILITY} THEN probability END AS p FROM holdout_scores)"""

CONFUSION_MATRIX = f"""{_RUNS},
cells AS (
    SELECT run_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS row_count
    FROM runs)
SELECT run_id, actual, predicted, if(actual = 1, 'Purchased', 'Not Purchased') AS actual_label,
       if(predicted = 1, 'Purchased', 'Not Purchased') AS predicted_label, row_count
FROM cells"""

CLASSIFICATION_REPORT = f"""{_RUNS},
classes AS (
    SELECT run_id, entry, tp + fn AS support, {CLASSIFICATION_METRICS}
    FROM (SELECT run_id, '1' AS entry, tp, fp, fn, tn FROM runs UNION ALL SELECT run_id, '0', tn, fn, fp, tp FROM runs)
    WHERE tp + fp + fn > 0)
SELECT run_id, entry, "precision", recall, f1_score, support, accuracy FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id"""

_THRESHOLDS = f"""{_RUNS},
thresholds AS (
    SELECT DISTINCT run_id, probability AS threshold,
           (sum(prod_taken) OVER w)::BIGINT AS tp, (sum(1 - prod_taken) OVER w)::BIGINT AS fp,
           sum(prod_taken) OVER run - sum(prod_taken) OVER w AS fn,
           sum(1 - prod_taken) OVER run - sum(1 - prod_taken) OVER w AS tn
    FROM usable WINDOW run AS (PARTITION BY run_id), w AS (PARTITION BY run_id ORDER BY probability DESC))"""

ROC_CURVE = f"""{_THRESHOLDS}
SELECT run_id, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM thresholds"""

BEST_F1_THRESHOLD = f"""{_THRESHOLDS},
tried AS (SELECT run_id, threshold, tp + fp AS contacted, {CLASSIFICATION_METRICS} FROM thresholds)
SELECT tried.* EXCLUDE (accuracy), runs.f1_score AS default_f1
FROM tried JOIN runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tried.f1_score DESC, threshold DESC) = 1"""

CAMPAIGN_GAINS = f"""{_USABLE},
placed AS (
    SELECT *, count(*) OVER run AS n, nullif(sum(prod_taken) OVER run, 0) AS run_buyers,
           row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, score_id) AS r
    FROM usable WINDOW run AS (PARTITION BY run_id)),
deciles AS (
    SELECT run_id, (10 * (r - 1) // n + 1)::INT AS decile, n, run_buyers, count(*) AS row_count,
           sum(prod_taken)::BIGINT AS buyers, min(probability) AS min_probability
    FROM placed GROUP BY ALL)
SELECT * EXCLUDE (n, run_buyers),
       sum(buyers) OVER (PARTITION BY run_id ORDER BY decile) / run_buyers AS captured_share,
       (buyers / row_count) / (run_buyers / n) AS lift
FROM deciles"""

SCORE_CALIBRATION = f"""{_USABLE}
SELECT run_id, least(floor(10 * probability), 9)::INT AS band, count(*) AS row_count,
       sum(prod_taken)::BIGINT AS buyers, avg(probability) AS mean_probability,
       avg(prod_taken) AS purchase_rate, avg((probability - prod_taken) ** 2) AS brier
FROM usable GROUP BY 1, 2"""

_SEGMENTS = union(
    """SELECT run_id, '@' AS column_name, @ AS segment, usable.prod_taken, probability
       FROM usable LEFT JOIN customers USING (customer_id)""",
    TEXT_FEATURES,
)
METRICS_BY_SEGMENT = f"""{_USABLE},
customers AS (FROM {NORMALIZED_PROSPECTS} QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1),
segments AS ({_SEGMENTS})
SELECT run_id, column_name, segment, row_count, buyers, "precision", recall, f1_score, roc_auc
FROM {_build_metrics_sql('segments', 'run_id, column_name, segment')}"""

COMPARE_RUNS = f"""{_USABLE},
pairs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY finished_at, run_id) AS previous_run_id
    FROM model_runs QUALIFY previous_run_id IS NOT NULL),
latest AS (
    SELECT *, probability > 0.5 AS high, (probability > 0.5) = (prod_taken = 1) AS correct
    FROM usable WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, customer_id ORDER BY score_id DESC) = 1)
SELECT pairs.run_id, previous_run_id, count(earlier.score_id) AS shared_customers,
       count(*) FILTER (later.high AND NOT earlier.high) AS promoted,
       count(*) FILTER (earlier.high AND NOT later.high) AS demoted,
       count(*) FILTER (later.correct AND NOT earlier.correct) AS corrected,
       count(*) FILTER (earlier.correct AND NOT later.correct) AS spoiled,
       avg(abs(later.probability - earlier.probability)) AS mean_abs_change
FROM pairs LEFT JOIN latest later ON later.run_id = pairs.run_id
LEFT JOIN latest earlier ON earlier.run_id = previous_run_id AND earlier.customer_id = later.customer_id
GROUP BY ALL"""

RUN_OVERVIEW = f"""{_RUNS},
search_sizes AS (
    SELECT search_id AS run_id, count(DISTINCT candidate_id) AS tried, count(fit_id) AS fitted
    FROM search_candidates LEFT JOIN fold_scores USING (candidate_id) GROUP BY ALL),
winners AS (SELECT search_id AS run_id, best_cv_f1 FROM ({BEST_CANDIDATES}))
SELECT run_id, coalesce(tried, 0) AS candidates, coalesce(fitted, 0) AS fits,
       n_estimators, max_depth, min_samples_split, min_samples_leaf, max_features, best_cv_f1,
       coalesce(row_count, 0) AS scored_rows, coalesce(buyers, 0) AS buyers, coalesce(tp, 0) AS tp,
       coalesce(fp, 0) AS fp, coalesce(f1_score, 0) AS f1_score, roc_auc, promoted, demoted
FROM model_runs LEFT JOIN search_sizes USING (run_id) LEFT JOIN winners USING (run_id)
LEFT JOIN runs USING (run_id) LEFT JOIN ({COMPARE_RUNS}) USING (run_id)"""
