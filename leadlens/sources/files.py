"""Utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_PARTIAL_WRITE_PREFIXES = ("_temporary", "part-", ".part-", "file_id=", "outcome=")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist, including `description` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {description} at {path}.")


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def _list_entry_names(spark: SparkSession, path: str) -> Iterator[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )


def list_partition_values(spark: SparkSession, path: str, key: str) -> list[int]:
    """Return the integer values of the `path/key=value` partition directories in ascending order."""
    split_names = (name.partition("=") for name in _list_entry_names(spark, path))
    return sorted(int(value) for prefix, _, value in split_names if prefix == key)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising `FileExistsError` if `path` holds data that is not a previous output."""
    if not is_write_complete(df.sparkSession, path):
        for name in _list_entry_names(df.sparkSession, path):
            if not name.startswith(_PARTIAL_WRITE_PREFIXES):
                raise FileExistsError(
                    f"{path} holds {name}, which is not part of an earlier output."
                )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.createNewFile(hadoop_path)


def write_json_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by `write_json_document`."""
    require_path_exists(spark, path, "JSON document")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
