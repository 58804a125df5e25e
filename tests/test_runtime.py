"""Runtime helpers: scratch paths, checkpointing, concurrent actions and session defaults."""

from types import SimpleNamespace

import pytest

from leadlens.runtime import (
    run_concurrently,
    materialize_with_metrics,
    new_scratch_path,
    workspace,
)
from leadlens.session import default_settings
from leadlens.sources import files


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_scratch_path_is_under_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(spark, "report").startswith("hdfs:///shared/report-")
    assert checkpoint_dirs == ["hdfs:///shared/"]


def test_only_local_session_falls_back_to_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {})[0], "report")
    spark, checkpoint_dirs = make_fake_session("local[2]", {})
    assert new_scratch_path(spark, "report").startswith(checkpoint_dirs[0])


@pytest.mark.parametrize("rows", [0, 10])
def test_metrics_are_collected_during_checkpointing(spark, rows):
    counts_df = (
        spark.range(100)
        .filter(f"hash(id) IS NOT NULL AND id < {rows}")
        .groupBy("id")
        .count()
    )
    materialized_df, metrics = materialize_with_metrics(
        counts_df, rows="count(*)", top="max(id)"
    )
    assert materialized_df.count() == rows and metrics == {
        "rows": rows,
        "top": rows - 1 if rows else None,
    }


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark, "trial") as materialize:
        df = materialize(spark.range(5).coalesce(1))
        (file_path,) = df.inputFiles()
        assert df.count() == 5 and files.exists(spark, file_path)
    assert not files.exists(spark, file_path)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
