"""Tests for the built-in corpus queries and pipeline on standard tables, edge-case rows and empty tables."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leadlens.llm import queries, queries_sql
from leadlens.llm.tables import DOCUMENT_COLUMNS, SCHEMAS, load_table
from leadlens.llm.vectors import to_unit_vectors
from leadlens.runtime import map_concurrently
from leadlens.sources.tables import table_path
from tests.llm.corpus import generate_text, make_corpus_table
from tests.support import assert_matches_sql, write_parquet_file


@pytest.fixture(scope="module")
def no_corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("no-corpus"))
    for name, schema in SCHEMAS.items():
        write_parquet_file(table_path(data_dir, name), schema, [])
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "page_archive_round_trip",
        "near_duplicate_documents",
        "near_duplicate_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    connection = duckdb.connect()
    for view in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {view} AS FROM '{table_path(small_dir, view)}'"
        )
    assert_matches_sql(
        getattr(queries, name)(spark, small_dir),
        connection,
        getattr(queries_sql, name.upper()),
    )


def test_held_out_accuracy(spark, small_dir):
    languages_df = queries.document_languages(spark, small_dir).join(
        load_table(spark, small_dir, "documents"), "doc_id"
    )
    assert (
        languages_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred AND NOT rejected))")
        .first()[0]
        > 0.98
    )
    quality_df = queries.document_quality(spark, small_dir).join(
        load_table(spark, small_dir, "labels"), "doc_id"
    )
    assert (
        quality_df.where("held_out")
        .selectExpr("avg(int(quality = predicted))")
        .first()[0]
        > 0.9
    )


def test_search_recall(spark, small_dir):
    embeddings = pq.read_table(table_path(small_dir, "embeddings"))
    ids = embeddings["vec_id"].to_numpy()
    vectors = to_unit_vectors(embeddings["embedding"].to_numpy())
    expected = {
        (ids[q], n)
        for q in np.flatnonzero(ids % 50 == 0)
        for n in ids[np.argsort(-vectors @ vectors[q])[1:6]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, small_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_empty_tables_produce_empty_results(spark, no_corpus_dir):
    public_members = (
        value for name, value in vars(queries).items() if not name.startswith("_")
    )
    jobs = [
        corpus_pipeline.run,
        *(
            job
            for job in public_members
            if getattr(job, "__module__", "") == queries.__name__
        ),
    ]
    assert (
        map_concurrently(spark, lambda job: job(spark, no_corpus_dir).collect(), jobs)
        == [[]] * 10
    )


def test_pipeline_applies_each_stage_and_reuses_outputs_on_rerun(
    spark, tiny_dir, tmp_path
):
    packed = corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).toPandas()
    lang_filtered, quality_filtered, deduped, mixed = (
        pq.read_table(tmp_path / name).to_pandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        tuple(stage.columns) == DOCUMENT_COLUMNS
        for stage in (lang_filtered, quality_filtered, deduped, mixed)
    )
    assert (
        set(lang_filtered.doc_id)
        > set(quality_filtered.doc_id)
        > set(deduped.doc_id)
        > set(mixed.doc_id)
        == set(packed.doc_id)
    )
    assert (
        len(quality_filtered) > 0.75 * load_table(spark, tiny_dir, "documents").count()
    )
    assert (
        deduped.text.is_unique
        and not mixed.doc_id.is_unique
        and packed.sequence_id.is_unique
    )
    words_before, words_after = (
        sum(len(text.split()) for text in stage.text) for stage in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)

    part_files = sorted(tmp_path.rglob("part-*"))
    assert corpus_pipeline.run(spark, tiny_dir, str(tmp_path)).count() == len(packed)
    assert sorted(tmp_path.rglob("part-*")) == part_files


def test_every_stage_handles_edge_case_rows(spark, no_corpus_dir):
    text = generate_text(0, 100)
    rows = [
        (1, text, "north", "a"),
        (1, text, "north", "a"),
        (2, text),
        (None, generate_text(1, 100)),
        (3, None),
        (4, ""),
    ]
    docs = make_corpus_table(
        spark,
        "documents",
        [*rows, (5, generate_text(2, 50_000, "south"), "south", "b")],
    )

    def collect_output_ids(stage):
        return sorted(
            row.doc_id or 0 for row in stage[1](spark, docs, no_corpus_dir).collect()
        )

    lang_filtered, quality_filtered, deduped, mixed, packed = map_concurrently(
        spark, collect_output_ids, corpus_pipeline.STAGES
    )
    assert (lang_filtered, quality_filtered, deduped) == (
        [0, 1, 1, 2, 5],
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 3, 4, 5],
    )
    assert (set(mixed), set(packed)) == ({0, 1, 2, 5}, {0, 1, 2, 3, 4, 5})
