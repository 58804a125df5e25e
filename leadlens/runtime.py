"""Shared scratch space, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import aliased_columns
from leadlens.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="leadlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and return it with aggregates computed over the checkpointed rows."""
    checkpointed_df = materialize(df)
    return (
        checkpointed_df,
        checkpointed_df.select(*aliased_columns(**agg_exprs)).collect()[0].asDict(),
    )


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table under `folder` (default: the shared directory) and read it back.

    Unlike a checkpoint, the table is compressed, has size statistics and supports column pruning.
    """
    path = f"{folder or get_shared_dir(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on context exit."""
    folder = new_scratch_path(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a `stage` function whose staging tables are deleted on context exit."""
    with temporary_folder(spark, purpose) as folder:
        yield partial(stage, folder=folder)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size to the Python workers. Only tasks may read its `value`."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), parallelism(spark))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it has too few partitions to use more than half of them.

    Call this before expensive per-row work. Large inputs are returned without a shuffle.
    """
    num_cores = parallelism(df.sparkSession)
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to `at_once` (default: all), and return results in order."""
    with ThreadPoolExecutor(at_once or max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action concurrently to each item of a small collection."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
