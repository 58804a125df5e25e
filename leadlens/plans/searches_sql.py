"""DuckDB SQL for the queries over the hyperparameter search log."""

from leadlens.plans.common_sql import expand_template, finite_or_null, union

_SETTINGS = (
    "n_estimators",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
    "max_features",
)
_SUMMARY = "if(count(@) = 3, avg(@), NULL) AS mean_@, if(count(@) = 3, stddev_pop(@), NULL) AS std_@"
_FOLDS = ", ".join(f"max(@) FILTER (fold_no = {fold}) AS @_{fold}" for fold in range(3))
_SCORES = ("valid_f1", "train_f1")
_TIMINGS = ("fit_seconds", "score_seconds")

_RESULTS = f"""
WITH fits AS (
    SELECT candidate_id, fold_no, {expand_template(finite_or_null('@') + ' AS @', _SCORES + _TIMINGS)}
    FROM fold_scores WHERE fold_no IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY candidate_id, fold_no ORDER BY fit_id DESC) = 1),
measured AS (
    SELECT candidate_id, search_id, {expand_template('@', _SETTINGS)},
           {expand_template(_FOLDS + ', ' + _SUMMARY, _SCORES)}, {expand_template(_SUMMARY, _TIMINGS)}
    FROM search_candidates LEFT JOIN fits USING (candidate_id) GROUP BY ALL),
results AS (
    SELECT *, rank() OVER (PARTITION BY search_id ORDER BY round(mean_valid_f1, 12) DESC NULLS LAST)::INT
              AS f1_rank
    FROM measured)"""

CV_RESULTS = f"{_RESULTS} SELECT * FROM results"

RANK_CANDIDATES = (
    f"{_RESULTS} SELECT candidate_id, search_id, mean_valid_f1, f1_rank FROM results"
)

BEST_CANDIDATES = f"""{_RESULTS}
SELECT search_id, candidate_id, {expand_template('@', _SETTINGS)}, mean_valid_f1 AS best_cv_f1, mean_train_f1,
       count(*) OVER (PARTITION BY search_id) AS complete_candidates,
       count(*) OVER (PARTITION BY search_id, f1_rank) AS tied_candidates
FROM results WHERE mean_valid_f1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY f1_rank, candidate_id) = 1"""

_VALUES = "SELECT '@' AS setting_name, coalesce(@::VARCHAR, 'unlimited') AS setting_value, * FROM kept"
SETTING_EFFECTS = f"""{_RESULTS},
kept AS (
    SELECT *, max(mean_valid_f1) OVER (PARTITION BY search_id) AS search_best
    FROM results WHERE mean_valid_f1 IS NOT NULL)
SELECT setting_name, setting_value, count(DISTINCT candidate_id) AS candidates,
       count(DISTINCT search_id) AS searches, avg(mean_valid_f1) AS mean_valid_f1,
       avg(search_best) AS mean_search_best, avg(fit_seconds) AS mean_fit_seconds
FROM ({union(_VALUES, _SETTINGS)}) JOIN fits USING (candidate_id) GROUP BY 1, 2"""
