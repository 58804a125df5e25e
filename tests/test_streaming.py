"""Streaming jobs match batch results however rows arrive, and resume with exactly-once results after a stop or crash."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadlens.forest.examples import TrainingSet
from leadlens.forest.settings import ForestSettings
from leadlens.models.purchase_model import PurchaseModel
from leadlens.operators.forms import conform_records, validate_domains
from leadlens.operators.joins import lookup_join
from leadlens.plans import streams, streams_sql
from leadlens.sources.tables import LEAD_DDL, SCHEMAS, read_table, table_path
from leadlens.streaming.job import StreamJob, read_parquet_stream
from leadlens.streaming.tables import AppendTable, KeyedTable, last_write_wins
from tests.customers import make_customers, with_all_features
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_tuples,
    write_parquet_file,
)


@pytest.fixture(scope="module")
def models(spark):
    training = TrainingSet.of(
        create_df(spark, LEAD_DDL, with_all_features(make_customers(400)))
    )
    return [
        PurchaseModel.fit(training, settings)
        for settings in (ForestSettings(8, 5, learner="mllib"), ForestSettings(8))
    ]


def run_with_interruptions(spark, data_dir, table_name, folder, build_job):
    """Stream a table in three batches, stopping after the first and crashing between the second's write and commit."""
    table = pq.read_table(table_path(data_dir, table_name))
    landing_dir = folder / "landing"
    landing_dir.mkdir()

    def stage_file_and_build_job(part_index):
        pq.write_table(
            table.take(list(range(part_index, len(table), 3))),
            landing_dir / f"{part_index}.parquet",
        )
        return build_job(
            read_parquet_stream(spark, str(landing_dir), SCHEMAS[table_name], 1),
            str(folder / "out"),
        )

    stage_file_and_build_job(0).catch_up()
    job = stage_file_and_build_job(1)

    def write_and_crash(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise OSError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, write_batch=write_and_crash).catch_up()
    return stage_file_and_build_job(2).catch_up()


def test_stream_join_spreads_hot_key_across_partitions(
    spark, tmp_path, settings_override
):
    settings_override(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    schema = "id bigint, key bigint"
    keys = [*[7] * 300, *range(600), None]
    write_parquet_file(
        tmp_path / "landing" / "rows.parquet",
        schema,
        ({"id": n, "key": key} for n, key in enumerate(keys)),
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "landing"), schema)
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(
        stream_df, lookup_df, ["key"], table_bytes=2**40
    ).selectExpr("*", "spark_partition_id() AS task")
    sink = AppendTable(spark, str(tmp_path / "joined"))
    rows = (
        StreamJob(joined_df, sink.append, str(tmp_path), sink.read)
        .catch_up()
        .orderBy("id")
        .collect()
    )
    assert [row.value for row in rows] == [
        -key if key in range(400) else None for key in keys
    ]
    assert len({row.task for row in rows if row.key == 7}) > 1


def test_keyed_table_is_unchanged_by_compaction_and_replays(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key",
        {"total": "sum(total)", **last_write_wins("note")},
        max_layers=2,
    )
    for batch_id in range(5):
        batch_df = create_df(
            spark,
            "key int, total bigint, note string",
            [(-1, 1, f"batch {batch_id}"), (batch_id, 1, None)],
        )
        expected = [
            (-1, batch_id + 1, f"batch {batch_id}"),
            *((key, 1, None) for key in range(batch_id + 1)),
        ]
        for _ in range(2):
            table.upsert(batch_df, batch_id)
            assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == expected


def test_small_batches_never_rewrite_a_large_keyed_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id", last_write_wins("value"), max_layers=2
    )
    for batch_id, size in enumerate([50_000, 1, 1, 1, 1]):
        table.upsert(
            spark.range(size).selectExpr("id", f"{batch_id} AS value"), batch_id
        )
        assert len(pq.read_table(tmp_path / f"batch={batch_id}")) == size
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 49_999),
        (4, 1),
    ]


def test_incremental_runs_count_each_row_exactly_once(spark, tmp_path):
    data_dir = tmp_path / "with space"
    output_dir = tmp_path / "out"
    for part in (1, 2, 3):
        rows = [
            {
                "score_id": 100 * part + n,
                "run_id": 1,
                "prod_taken": 1,
                "probability": 0.9,
            }
            for n in range(90)
        ]
        write_parquet_file(
            data_dir / "holdout_scores.parquet" / f"{part}.parquet",
            SCHEMAS["holdout_scores"],
            rows,
        )
        assert (
            streams.stream_run_metrics(spark, str(data_dir), str(output_dir)).first().tp
            == 90 * part
        )
        assert (
            len(list((output_dir / "checkpoint" / "commits").glob("[0-9]"))) == 3 * part
        )


def test_interrupted_replay_resumes_from_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert
    attempted_batch_ids = []

    def fail_once(table, batch_df, batch_id):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise OSError("lost the cluster")
        original_upsert(table, batch_df, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", fail_once)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        streams.stream_request_quality(spark, awkward_dir, str(tmp_path))
    result_df = streams.stream_request_quality(spark, awkward_dir, str(tmp_path))
    assert attempted_batch_ids == [0, 1, 1, 2]
    assert_matches_sql(
        result_df, connect_duckdb(awkward_dir), streams_sql.STREAM_REQUEST_QUALITY
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
