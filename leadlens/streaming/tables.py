"""Parquet tables with exactly-once streaming writes, partitioned by micro-batch."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import with_sql_columns
from leadlens.sources import files
from leadlens.sources.keyed import Manifest
from leadlens.sources.tables import read_table


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across sequential writes so that streaming state is updated only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Writes are idempotent: a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        files.safe_overwrite_writer(df, self.folder(batch_id)).parquet(
            self.folder(batch_id)
        )

    def folder(self, batch_id: int) -> str:
        """Return the partition path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the IDs of completed batches. Writes are sequential, so only the last can be incomplete."""
        ids = files.list_partition_values(self.spark, self.path, "batch")
        is_complete = not ids or files.is_write_complete(
            self.spark, self.folder(ids[-1])
        )
        return ids if is_complete else ids[:-1]

    def read(self) -> DataFrame:
        """Read all completed batches."""
        if not (batch_ids := self.batch_ids()):
            raise FileNotFoundError(f"No batch has been written to {self.path} yet.")
        return self.spark.read.parquet(*map(self.folder, batch_ids))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that upserts each batch, with one current row per `key`.

    `merge` maps each non-key column to the aggregate that combines a key's versions; `last_write_wins`
    builds a mapping that keeps the latest batch's values. Each batch writes only the changed keys as a
    new layer and publishes a manifest, which lets any job read one row per key with `read_table`.

    When `max_layers` would be exceeded, the newest layers are compacted into one. An older layer is
    included only once the newer ones total half its size, so small batches never rewrite a large table.
    """

    spark: SparkSession
    path: str
    key: str
    merge: Mapping[str, str]
    max_layers: int = 16

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch, which may contain duplicate keys, into the table."""
        current_manifest = Manifest.latest(self.spark, self.path)
        if current_manifest and current_manifest.batch_id >= batch_id:
            if current_manifest.batch_id > batch_id:
                raise FileExistsError(
                    f"{self.path} is ahead of this stream's checkpoint."
                )
            # The batch is already committed, but it must still be evaluated for streaming state to advance.
            df.write.format("noop").mode("overwrite").save()
            return
        layers = current_manifest.layers if current_manifest else []
        num_retained = self._layers_to_keep(layers)
        versions_df = with_sql_columns(df, {"_batch": f"{batch_id}L"})
        if paths_to_compact := [
            f"{self.path}/{layer}" for layer in layers[num_retained:]
        ]:
            versions_df = versions_df.unionByName(
                self.spark.read.parquet(*paths_to_compact), allowMissingColumns=True
            )
        manifest = Manifest(
            batch_id,
            self.key,
            dict(self.merge),
            [*layers[:num_retained], f"batch={batch_id}"],
        )
        AppendTable(self.spark, self.path).append(
            manifest.merged(versions_df), batch_id
        )
        manifest.publish(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return read_table(self.spark, self.path)

    def _layers_to_keep(self, layers: Sequence[str]) -> int:
        if len(layers) < self.max_layers:
            return len(layers)
        sizes = [
            files.size_bytes(self.spark, f"{self.path}/{layer}") for layer in layers
        ]
        return next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            len(layers) - 1,
        )


def last_write_wins(*columns: str) -> dict[str, str]:
    """Build a `KeyedTable.merge` mapping that keeps each column's value from the latest batch."""
    return {name: f"max_by(`{name}`, _batch)" for name in columns}
