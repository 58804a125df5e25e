"""Tests for lossless WARC normalization and page archiving round trips."""

import gzip
import hashlib
import json
import random

import pytest

from leadlens.llm.page_archives import archive_pages, extract_archived_pages
from leadlens.llm.warc import (
    CorruptArchiveError,
    normalize_archives,
    read_index,
    read_records,
)
from tests.llm.corpus import generate_text, make_corpus_table


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nNote: one\r\n two\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    blocks = [
        b"",
        make_warc_record(99, b"a record inside a record"),
        random.Random(0).randbytes(3_000_000),
        b"same",
        b"same",
    ]
    blocks += [generate_text(n, 300).encode() for n in range(40)]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    source = tmp_path / "raw crawl"
    target = tmp_path / "100% splittable"
    (source / "later").mkdir(parents=True)
    (source / "a.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    (source / "later" / "a.warc.gz").write_bytes(
        gzip.compress(records[0][:9]) + gzip.compress(records[0][9:])
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))

    manifest = normalize_archives(spark, str(source), str(target))
    assert sorted(row.records for row in manifest.collect()) == [0, 1, len(records)]
    archive_bytes = (target / "a.warc.gz").read_bytes()
    index = [
        json.loads(line) for line in (target / "a.warc.gz.idx").read_text().splitlines()
    ]
    assert gzip.decompress(archive_bytes) == b"".join(records)
    assert [
        gzip.decompress(archive_bytes[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records

    records_df = read_records(
        read_index(spark, str(target)).filter("archive NOT LIKE '%later%'"),
        split_bytes=2000,
    )
    rows = sorted(
        records_df.selectExpr(
            "offset", "block", "headers['note'] AS note", "spark_partition_id()"
        ).collect()
    )
    assert [row.block for row in rows] == blocks and rows[0].note == "one two"
    assert len({row[3] for row in rows}) > 1
    with pytest.raises(FileExistsError):
        normalize_archives(spark, str(source), str(target))


def test_corrupt_archives_raise_unless_salvage_is_enabled(spark, tmp_path):
    # These archives are intentionally corrupted.
    valid_record = make_warc_record(1, b"sound")
    archives = {
        "cut": gzip.compress(
            valid_record + make_warc_record(2, random.Random(0).randbytes(100_000))
        )[:-5000],
        "long": gzip.compress(
            valid_record
            + make_warc_record(2, b"abc").replace(b"length: 3", b"length: 2")
        ),
        "stray": gzip.compress(valid_record + b"not a record\r\n"),
    }
    (tmp_path / "raw").mkdir()
    for name, content in archives.items():
        (tmp_path / "raw" / f"{name}.warc.gz").write_bytes(content)
    with pytest.raises(
        CorruptArchiveError, match="cut.warc.gz is damaged after 1 records"
    ):
        normalize_archives(spark, f"{tmp_path}/raw", f"{tmp_path}/strict")
    with pytest.raises(FileNotFoundError):
        read_index(spark, f"{tmp_path}/strict")
    manifest = normalize_archives(
        spark, f"{tmp_path}/raw", f"{tmp_path}/salvaged", salvage=True
    ).collect()
    assert [(row.records, bool(row.damage)) for row in manifest] == [(1, True)] * 3
    assert all(
        gzip.decompress(path.read_bytes()) == valid_record
        for path in (tmp_path / "salvaged").glob("*.gz")
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(0, 200_000, "east") + "\r\n\r\nWARC/1.1\r\n\x00"
    pages = {
        1: large_html,
        2: large_html,
        3: large_html,
        None: large_html,
        4: small_html,
        5: small_html,
        6: None,
        7: "",
        8: long_html,
    }
    rows = [
        (n, f"http://example.org/{n}\r\nPage-ID: 0" if n != 6 else None, html)
        for n, html in pages.items()
    ]
    archive_pages(
        make_corpus_table(spark, "pages", [*rows, rows[2]]), f"{tmp_path}/crawl"
    )
    records_df = read_records(read_index(spark, f"{tmp_path}/crawl"))
    actual = extract_archived_pages(records_df).collect()

    assert (
        len(actual) == len(pages) + 1
        and {row.page_id for row in actual} == pages.keys()
    )
    for row in actual:
        payload = (pages[row.page_id] or "").encode()
        expected = (
            ("revisit", 3, None)
            if row.page_id in (1, 2, None)
            else ("response", None, payload)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected
        assert (row.declared_bytes, row.declared_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        assert row.url == (
            "about:blank"
            if row.page_id == 6
            else f"http://example.org/{row.page_id}%0D%0APage-ID: 0"
        )
    headers = {
        row.headers.get("page-id"): row.headers
        for row in records_df.select("headers").collect()
    }
    assert (
        headers["1"]["warc-refers-to"]
        == headers["3"]["warc-record-id"]
        != headers["1"]["warc-record-id"]
    )
