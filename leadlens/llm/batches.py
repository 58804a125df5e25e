"""Utilities for processing a task's rows with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlens.functions.sql import quoted

Group = dict[str, np.ndarray]
Columns = Sequence[np.ndarray]

_OUTPUT_ROWS = 2**14
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the rest of the session, unless a limit is already configured.

    With Spark's default 10,000-row limit, documents can use hundreds of megabytes off-heap per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `id` and `text` for processing in Python workers, and limit the session's Arrow batch size."""
    limit_batch_bytes(docs.sparkSession)
    return docs.selectExpr(
        f"{quoted(id_column)} AS id", f"string({quoted(text_column)}) AS text"
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 2 * _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's `text` column holds at most `slice_bytes` plus one value."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each string as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and its value offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rows_as_binaries(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return unflatten_bytes(matrix.ravel().view(np.uint8), offsets).cast(pa.binary())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Group], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group of rows. It receives NumPy columns and yields columns matching `schema`.

    Keys must be non-null integers, and the caller must bound the group size. Unlike `applyInArrow`,
    this transfers many groups per Arrow batch, which matters when most groups have two or three rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(results: list[Columns]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_rows = [], 0
        for group in _iter_groups(batches, keys):
            for columns in func(group):
                results.append(columns)
                buffered_rows += len(columns[0]) + 1
                if buffered_rows >= _OUTPUT_ROWS:
                    yield build_batch(results)
                    results, buffered_rows = [], 0
        if results:
            yield build_batch(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Group]:
    for _, runs in groupby(_iter_key_runs(batches, keys), itemgetter(0)):
        first, *rest = (run for _, run in runs)
        yield (
            {
                name: np.concatenate([run[name] for run in (first, *rest)])
                for name in first
            }
            if rest
            else first
        )


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[bytes, Group]]:
    """Yield runs of consecutive rows with equal keys within each batch."""
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        key_values = np.column_stack([columns[key] for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield key_values[start].tobytes(), {
                name: column[start:stop] for name, column in columns.items()
            }
