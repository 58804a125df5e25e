"""Make WARC archives splittable and read their records through an offset index.

An archive compressed as a single gzip stream can only be read sequentially by one task. Normalising
decompresses it once and writes each record as a separate gzip member, with a sidecar offset index.
This allows random access to records and lets any number of tasks read a file in parallel.

Tasks access files through `pyarrow.fs`, so they must be on storage that is shared by all executors
and supported by pyarrow, such as HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadlens.runtime import materialize, get_shuffle_parallelism
from leadlens.sources import files

INDEX_SUFFIX = ".idx"
RECORD_END = b"\r\n\r\n"

_INDEX_SCHEMA = "offset bigint, length bigint, record_type string, record_id string, target_uri string"
_MANIFEST_SCHEMA = (
    "source string, archive string, records bigint, bytes bigint, damage string"
)
_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, block binary"
)

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**23


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC data."""


def normalize_archives(
    spark: SparkSession,
    source: str,
    target: str,
    compression_level: int = 1,
    salvage: bool = False,
) -> DataFrame:
    """Rewrite each `.gz` file under `source` as a splittable, indexed archive in the new directory `target`.

    Record bytes and order are preserved, including duplicates. Each task buffers one compressed
    record at a time and is deterministic, so it is safe to retry. Multi-member archives are
    accepted as input, and an empty archive stays empty.

    Returns a manifest with one row per file: source, archive, records, bytes and `damage` (the error
    message, or null for a valid file). For a corrupt file, records before the corruption are kept,
    and `CorruptArchiveError` is raised unless `salvage` is set.
    """
    files.require_path_exists(spark, source, "folder of archives")
    if files.exists(spark, target):
        raise FileExistsError(f"{target} exists already.")
    file_system, target_path = files.resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path)
    source_path = urlsplit(files.full_uri(spark, source)).path
    target_uri = files.full_uri(spark, target)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def normalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            relative_path = posixpath.relpath(urlsplit(uri).path, source_path)
            archive = f"{target_uri}/{relative_path}" + (
                "" if relative_path.endswith(".warc.gz") else ".warc.gz"
            )
            manifest_row = {
                "source": uri,
                "archive": archive,
                **_normalize_file(uri, archive, compression_level),
            }
            yield pa.RecordBatch.from_pylist([manifest_row], arrow_schema)

    listing = spark.read.format("binaryFile").load(
        source, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    manifest = materialize(
        listing.select("_metadata.file_path").mapInArrow(
            normalize_partition, _MANIFEST_SCHEMA
        )
    )
    if not salvage and (
        corrupt := manifest.where("damage IS NOT NULL").orderBy("source").first()
    ):
        raise CorruptArchiveError(
            f"{corrupt.source} is damaged after {corrupt.records} records: {corrupt.damage}"
        )
    files.touch(spark, f"{target}/_SUCCESS")
    return manifest


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised directory's record index: archive, offset, length, record_type, record_id and target_uri."""
    files.require_path_exists(
        spark, f"{folder}/_SUCCESS", "finished set of normalised archives"
    )
    entries = spark.read.json(
        folder,
        _INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
    )
    archive_expr = (
        f"left(_metadata.file_path, length(_metadata.file_path) - {len(INDEX_SUFFIX)})"
    )
    return entries.selectExpr(f"{archive_expr} AS archive", "*")


def read_records(index: DataFrame, split_bytes: int = 2**22) -> DataFrame:
    """Fetch the records referenced by `read_index` rows, returning archive, offset, headers and block.

    Header names are lower-cased. Filter the index first to read a subset of records. Archives are
    divided into splits of `split_bytes`, each of which may be read by a different task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _fetch_records(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            records.append(record)
            buffered_bytes += len(record["block"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    entries = index.selectExpr(
        "archive", "offset", "length", f"offset DIV {split_bytes} AS split"
    )
    # Set the partition count explicitly: the index is far smaller than the records, so Spark must not size tasks by it.
    splits = entries.repartition(
        get_shuffle_parallelism(index.sparkSession), "archive", "split"
    )
    return (
        splits.sortWithinPartitions("archive", "offset")
        .drop("split")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _normalize_file(source: str, archive: str, compression_level: int) -> dict:
    file_system, path = _resolve_uri(source)
    record_count, offset, error_message = 0, 0, None
    with (
        file_system.open_input_stream(
            path, compression=None, buffer_size=_CHUNK_BYTES
        ) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
        _atomic_write(archive + INDEX_SUFFIX) as index,
        _atomic_write(archive) as output,
    ):
        try:
            for headers, member in _iter_gzip_members(stream, compression_level):
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "target_uri": headers.get("warc-target-uri"),
                }
                output.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {"records": record_count, "bytes": offset, "damage": error_message}


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """For each record in a decompressed archive, yield its headers and the full record as one gzip member."""
    while raw_header := _read_header(stream):
        headers = _parse_header(raw_header)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length.")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
        remaining = int(headers["content-length"])
        parts = [compressor.compress(raw_header)]
        while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptArchiveError(
                "A record does not end where its Content-Length says."
            )
        yield headers, b"".join(
            [*parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not start with a WARC version.")
    raw_header = bytearray(line)
    while raw_header and line not in (b"\r\n", b"\n"):
        raw_header += (line := stream.readline(_MAX_HEADER_BYTES))
        if not line or len(raw_header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("A record's header does not end.")
    return bytes(raw_header)


def _parse_header(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        file_system, path = _resolve_uri(archive)
        with file_system.open_input_file(path) as file:
            for entry in archive_entries:
                record = io.BytesIO(
                    zlib.decompress(
                        file.read_at(entry["length"], entry["offset"]), _GZIP_FORMAT
                    )
                )
                headers = _parse_header(_read_header(record))
                yield {
                    **entry,
                    "headers": headers,
                    "block": record.read(int(headers["content-length"])),
                }


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + colon + rest)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to `uri` on success."""
    file_system, path = _resolve_uri(uri)
    parent_dir, filename = posixpath.split(path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
