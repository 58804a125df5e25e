"""Queries over the hyperparameter search log (search_candidates and fold_scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import search_log
from leadlens.runtime import materialize, new_scratch_path
from leadlens.sources.csv import write_csv
from leadlens.sources.tables import load_table


def _load_search_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "search_candidates"), load_table(
        spark, data_dir, "fold_scores"
    )


def cv_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write to CSV and return each candidate's fold scores, means, standard deviations, timings and rank."""
    results_df = materialize(search_log.cv_results(*_load_search_log(spark, data_dir)))
    write_csv(results_df, output or new_scratch_path(spark, "cv-results"))
    return results_df


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates within each search by mean validation F1."""
    scores_df = search_log.candidate_scores(*_load_search_log(spark, data_dir))
    return search_log.rank_candidates(
        scores_df.select("candidate_id", "search_id", "mean_valid_f1")
    )


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters of each search, with the training score to help detect overfitting."""
    return search_log.best_candidates(*_load_search_log(spark, data_dir))


def setting_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fit time and validation F1 per hyperparameter value, to help narrow future searches."""
    return search_log.setting_effects(*_load_search_log(spark, data_dir))
