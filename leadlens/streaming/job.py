"""The common streaming job abstraction and file-based streaming sources."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadlens.runtime import parallelism
from leadlens.session import STREAM_SETTINGS, default_settings
from leadlens.sources import files

REPLAY_BATCHES = 3
_PARTS_PER_REPLAYED_BATCH = 6
_FILES_PER_CORE = 8


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, a writer that stores its micro-batches under `output`, and a `result` reader.

    An interrupted micro-batch is retried with the same ID and rows. Every `write_batch` is
    idempotent, so a job recreated with the same `output` resumes exactly where it stopped.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    output: str
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with a Structured Streaming trigger, such as `processingTime='1 minute'`."""
        writer = (
            self.stream.writeStream.foreachBatch(self.write_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
        )
        with default_settings(self.stream.sparkSession, STREAM_SETTINGS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column `key`, without a watermark.

    The state store holds only the keys and retains them indefinitely. Spark's streaming
    deduplication has no map-side combine, so each Arrow batch is deduplicated before the shuffle.
    Otherwise, every duplicate of a hot key would be sent to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first. Each micro-batch defaults to a few files per core."""
    max_files = files_per_batch or _FILES_PER_CORE * parallelism(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def copy_to_landing(
    spark: SparkSession,
    path: str,
    schema: str,
    landing_dir: str,
    min_parts: int = 1,
    rows: str = "true",
) -> str:
    """Copy a Parquet table's new files to `landing_dir` as an incremental load of at least `min_parts` files.

    Only rows matching the SQL predicate `rows` are copied. Each load is a subdirectory that records
    its source files, and an incomplete load is rewritten. Returns the path of the latest load.
    """
    files.require_path_exists(spark, path, "table")
    load_paths = [
        f"{landing_dir}/load={load_id}"
        for load_id in files.list_partition_values(spark, landing_dir, "load")
    ]
    load_paths = [
        load_path
        for load_path in load_paths
        if files.exists(spark, f"{load_path}/_LANDED")
    ]
    copied_files = {
        source
        for load_path in load_paths
        for source in files.read_json_document(spark, f"{load_path}/_sources.json")
    }
    new_files = sorted(
        set(spark.read.schema(schema).parquet(path).inputFiles()) - copied_files
    )
    if new_files or not load_paths:
        load_paths.append(load_path := f"{landing_dir}/load={len(load_paths)}")
        new_df = (
            spark.read.schema(schema).parquet(*map(unquote, new_files)).filter(rows)
        )
        files.safe_overwrite_writer(new_df, load_path).option(
            "maxRecordsPerFile", math.ceil(new_df.count() / min_parts)
        ).parquet(load_path)
        files.write_json_document(spark, f"{load_path}/_sources.json", new_files)
        files.touch(spark, f"{load_path}/_LANDED")
    return load_paths[-1]


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    landing_dir: str,
    min_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a Parquet table as a stream of at least `min_batches` micro-batches, regardless of its file count.

    Each call first copies the table's new files to `landing_dir`, so a restarted stream picks up
    newly added data. Use `read_parquet_stream` for directories that are too large to copy.
    """
    load_path = copy_to_landing(
        spark, path, schema, landing_dir, min_batches * _PARTS_PER_REPLAYED_BATCH
    )
    file_count = len(spark.read.schema(schema).parquet(load_path).inputFiles())
    files_per_batch = min(
        math.ceil(file_count / min_batches), (file_count - 1) // max(1, min_batches - 1)
    )
    return read_parquet_stream(
        spark,
        f"{landing_dir}/*",
        schema,
        min(max(1, files_per_batch), _FILES_PER_CORE * parallelism(spark)),
    )
