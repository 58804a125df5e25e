"""Queries with no SQL equivalent, checked using invariants and holdout metrics."""

from collections import Counter
from statistics import fmean

import pytest

from leadlens.plans import (
    features,
    features_sql,
    preparation,
    requests_sql,
    scoring,
    streams,
    training,
)
from leadlens.plans.evaluation import approx_roc_auc, f1_confidence_interval
from leadlens.plans.evaluation_sql import F1_SCORE, ROC_AUC
from leadlens.plans.requests import conform_records
from leadlens.runtime import map_concurrently
from leadlens.schema import PRODUCTS
from leadlens.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    pairwise_auc,
    records,
    collect_sorted_tuples,
)

UNLABELLED_PROSPECTS_SQL = """
    SELECT customer_id, max(row_no) AS row_no FROM prospects
    GROUP BY customer_id HAVING arg_max_null(prod_taken, row_no) IS NULL"""


def compute_auc(df, probability_col="probability"):
    return pairwise_auc(df.select("prod_taken", probability_col).collect())


@pytest.mark.parametrize("query", [training.fit_forest, training.model_store])
def test_models_meet_auc_threshold_on_test_split(spark, small_dir, query):
    scores_df = query(spark, small_dir)
    expected_sql = "SELECT lead_id, prod_taken FROM test_leads"
    assert_matches_sql(
        scores_df.select("lead_id", "prod_taken"),
        connect_duckdb(small_dir),
        expected_sql,
    )
    assert compute_auc(scores_df) > 0.8


def test_reloaded_model_scores_edge_case_rows_identically(spark, awkward_dir):
    rows = records(training.model_store_reload(spark, awkward_dir))
    assert len(rows) == 60 and all(
        0 <= row["probability_before"] == row["probability_after"] <= 1 for row in rows
    )


def test_metadata_lists_only_populated_features(spark, awkward_dir):
    (row,) = records(training.model_metadata(spark, awkward_dir))
    assert (
        len(row["numeric_features"]),
        len(row["text_features"]),
        row["testing_rows"],
    ) == (11, 5, 40)


def test_out_of_fold_scores_meet_auc_threshold_without_leakage(spark, small_dir):
    scores_df = training.out_of_fold_scores(spark, small_dir)
    folds_df = scores_df.select("lead_id", "prod_taken", "fold_no")
    assert_matches_sql(
        folds_df, connect_duckdb(small_dir), features_sql.STRATIFIED_FOLDS
    )
    assert 0.8 < compute_auc(scores_df) < 0.95


def test_variants_meet_auc_threshold_and_passport_is_a_top_feature(spark, small_dir):
    variants = records(training.model_variants(spark, small_dir))
    assert sorted(row["feature_count"] for row in variants) == [14, 14, 18, 18]
    assert min(row["roc_auc"] for row in variants) > 0.78
    importances = records(training.feature_importance(spark, small_dir))
    assert len(importances) == 18 and "passport" in {
        row["column_name"] for row in importances if row["place"] <= 3
    }


def test_tuned_model_uses_best_search_candidate(spark, small_dir):
    fits = records(training.random_search(spark, small_dir))
    (tuned,) = records(training.train_tuned_model(spark, small_dir))
    best_fits = [fit for fit in fits if fit["f1_rank"] == 1]
    assert len(fits) == 36 and all(
        f["valid_rows"] == (tuned["training_rows"] + 2 - f["fold_no"]) // 3
        for f in fits
    )
    assert tuned["best_cv_f1"] == pytest.approx(
        fmean(fit["valid_f1"] for fit in best_fits)
    )
    assert tuned["best_cv_f1"] > 0.5 and tuned["roc_auc"] > 0.8
    assert (
        tuned["tp"] + tuned["fp"] + tuned["fn"] + tuned["tn"] == tuned["testing_rows"]
    )


def test_run_history_records_two_complete_searches(spark, tiny_dir):
    first, second = sorted(training.train_run_history(spark, tiny_dir).collect())
    counts_sql = (
        "SELECT count(*), sum(prod_taken) FROM test_leads WHERE prod_taken IN (0, 1)"
    )
    (expected_counts,) = connect_duckdb(tiny_dir).sql(counts_sql).fetchall()
    for run_id, run in enumerate((first, second), 1):
        assert (run.run_id, run.candidates, run.fits, run.scored_rows, run.buyers) == (
            run_id,
            12,
            36,
            *expected_counts,
        )
    assert (
        second.promoted - second.demoted == second.tp + second.fp - first.tp - first.fp
    )


def test_halving_search_and_early_stopping_converge_to_accurate_models(
    spark, small_dir
):
    halving_rows = records(training.halving_search(spark, small_dir))
    assert Counter(row["round_no"] for row in halving_rows if row["kept"]) == {
        1: 4,
        2: 2,
        3: 1,
    }
    assert all(
        row["mean_valid_f1"] >= 0.45
        for row in halving_rows
        if row["round_no"] == 3 and row["kept"]
    )
    *earlier, last = records(training.grow_forest_until_stable(spark, small_dir))
    assert all(row["gain"] >= 0.001 for row in earlier[1:]) and (
        last["gain"] < 0.001 or last["trees"] == 400
    )
    assert last["valid_auc"] >= 0.75


def test_retrained_model_meets_auc_threshold(spark, small_dir):
    (summary,) = records(training.retrain_end_to_end(spark, small_dir))
    assert summary["training_rows"] >= 2000 and summary["roc_auc"] >= 0.75


def test_passport_holders_score_higher_in_all_serving_paths(spark, small_dir):
    requests_df, prospects_df = (
        load_table(spark, small_dir, name) for name in ("score_requests", "prospects")
    )
    cases = [
        (scoring.batch_score_requests, requests_df, "request_id"),
        (streams.stream_customer_priority, requests_df, "request_id"),
        (streams.stream_score_posts, conform_records(spark, small_dir), "post_id"),
        (scoring.pre_contact_call_list, prospects_df, "row_no"),
        (scoring.what_if_products, prospects_df, "row_no"),
    ]

    def compute_passport_score_gap(case):
        query, source_df, join_key = case
        scores_df = (
            query(spark, small_dir)
            .select(join_key, "probability")
            .join(source_df.select(join_key, "passport"), join_key)
        )
        mean_scores = dict(scores_df.groupBy("passport").avg("probability").collect())
        return mean_scores[1] - mean_scores[0]

    assert min(map_concurrently(spark, compute_passport_score_gap, cases)) > 0.1


def test_retraining_counts_only_distinct_rows_labelled_0_or_1(spark, awkward_dir):
    counts_sql = """
        SELECT count(*) AS raw_rows, count(*) - count(DISTINCT row_no) AS duplicate_rows,
               4 * count(DISTINCT row_no) FILTER (prod_taken IN (0, 1)) // 5 AS training_rows,
               count(DISTINCT row_no) FILTER (prod_taken IN (0, 1)) - training_rows AS testing_rows
        FROM prospects"""
    summary_df = training.retrain_end_to_end(spark, awkward_dir)
    assert_matches_sql(
        summary_df.select(summary_df.columns[:4]),
        connect_duckdb(awkward_dir),
        counts_sql,
    )


def test_batch_streaming_and_pre_rollover_scoring_results_match(spark, tiny_dir):
    batch_df = scoring.batch_score_requests(spark, tiny_dir)
    validity_sql = f"SELECT request_id, valid FROM ({requests_sql.VALIDATE_DOMAINS})"
    assert_matches_sql(
        batch_df.select("request_id", "valid"), connect_duckdb(tiny_dir), validity_sql
    )
    assert batch_df.filter("valid = (probability IS NULL)").count() == 0
    assert set(collect_sorted_tuples(batch_df.filter("valid").drop("valid"))) <= set(
        collect_sorted_tuples(scoring.batch_score(spark, tiny_dir))
    )
    assert collect_sorted_tuples(
        streams.stream_score(spark, tiny_dir)
    ) == collect_sorted_tuples(batch_df)

    rollover_df = streams.stream_model_rollover(spark, tiny_dir)
    assert_matches_sql(
        rollover_df.select("request_id", "valid"),
        connect_duckdb(tiny_dir),
        validity_sql,
    )
    v1_rows, v2_rows = (
        set(
            collect_sorted_tuples(
                rollover_df.filter(f"model_version = {v}").drop("model_version")
            )
        )
        for v in (1, 2)
    )
    assert (
        v1_rows
        and v1_rows <= set(collect_sorted_tuples(batch_df))
        and not v2_rows <= set(collect_sorted_tuples(batch_df))
    )


def test_streams_score_every_post_and_every_known_customer(spark, awkward_dir):
    posts_df = streams.stream_score_posts(spark, awkward_dir)
    assert_matches_sql(
        posts_df.select("post_id"),
        connect_duckdb(awkward_dir),
        "SELECT DISTINCT post_id FROM form_posts",
    )
    customer_ids_sql = (
        "SELECT DISTINCT customer_id FROM score_requests WHERE customer_id IS NOT NULL"
    )
    priorities_df = streams.stream_customer_priority(spark, awkward_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        priorities_df.select("customer_id"),
        connect_duckdb(awkward_dir),
        customer_ids_sql,
    )


def test_every_undecided_customer_is_listed_once_and_has_one_best_product(
    spark, tiny_dir
):
    calls_df = scoring.pre_contact_call_list(spark, tiny_dir)
    assert_matches_sql(
        calls_df.select("customer_id", "row_no"),
        connect_duckdb(tiny_dir),
        UNLABELLED_PROSPECTS_SQL,
    )
    offers_df = scoring.what_if_products(spark, tiny_dir)
    assert_matches_sql(
        offers_df.filter("is_best").select("customer_id", "row_no"),
        connect_duckdb(tiny_dir),
        UNLABELLED_PROSPECTS_SQL,
    )
    assert Counter(row.product for row in offers_df.collect()) == dict.fromkeys(
        PRODUCTS, calls_df.count()
    )


def test_estimated_bounds_contain_exact_metrics(spark, awkward_dir):
    exact_aucs = dict(connect_duckdb(awkward_dir).sql(ROC_AUC).fetchall())
    auc_bounds = {
        row.run_id: (row.auc_low, row.auc_high)
        for row in approx_roc_auc(spark, awkward_dir).collect()
    }
    assert auc_bounds == {
        run_id: pytest.approx((auc, auc), abs=0.003)
        for run_id, auc in exact_aucs.items()
    }
    intervals_df = f1_confidence_interval(spark, awkward_dir).filter(
        "f1_score BETWEEN f1_low AND f1_high"
    )
    assert_matches_sql(
        intervals_df.select("run_id", "f1_score"), connect_duckdb(awkward_dir), F1_SCORE
    )


def test_profiles_and_splits_cover_every_column_and_row(spark, awkward_dir):
    profile = records(preparation.approx_column_profile(spark, awkward_dir))
    non_constant_cols = [
        row["column_name"] for row in profile if not row["is_constant"]
    ]
    assert (
        len(profile) == 24
        and preparation.drop_constant_columns(spark, awkward_dir).columns
        == non_constant_cols
    )
    quantiles = records(features.approx_feature_quantiles(spark, awkward_dir))
    assert len(quantiles) == 60 and all(
        (row["estimate"] is None) == (row["value_count"] == 0) for row in quantiles
    )
    labelled_sql = (
        "SELECT DISTINCT row_no, prod_taken FROM prospects WHERE prod_taken IS NOT NULL"
    )
    for query in (preparation.stratified_split, preparation.approx_stable_split):
        assert_matches_sql(
            query(spark, awkward_dir).select("row_no", "prod_taken"),
            connect_duckdb(awkward_dir),
            labelled_sql,
        )
