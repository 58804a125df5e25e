"""Converts web pages to and from WARC records, deduplicating large payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadlens.functions.sql import with_sql_columns, literal, aliased_columns, quoted
from leadlens.llm.warc import RECORD_END, normalize_archives
from leadlens.operators.joins import lookup_join
from leadlens.runtime import temporary_folder

# The profile that WARC 1.1 defines for a revisit of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = literal("\r\n")


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to normalised archives in a new `output_dir` and return their manifest.

    Spark commits the records as whole-file gzip, which `normalize_archives` then makes splittable.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Among identical payloads of
    at least `min_revisit_bytes`, the largest id is written as the response record and the others as
    revisit records. Rows tied for the largest id are all responses, and a null id sorts lowest.
    A null URL is written as `about:blank`, and line breaks in a URL are percent-encoded. Empty input
    produces no records.
    """
    payloads = pages.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"string({quoted(url_column)}) AS url",
        f"coalesce(string({quoted(html_column)}), '') AS payload",
    )
    payloads = with_sql_columns(
        payloads, {"digest": "sha1(payload)", "size": "octet_length(payload)"}
    )
    by_digest = payloads.filter(f"size >= {min_revisit_bytes}").groupBy("digest")
    originals = (
        by_digest.agg(*aliased_columns(original="max(id)", rows="count(*)"))
        .filter("rows > 1")
        .drop("rows")
    )
    records = _format_records(lookup_join(payloads, originals, ["digest"]), captured_at)
    with temporary_folder(pages.sparkSession, "whole-file-gzip") as staging_dir:
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(
            f"{staging_dir}/records", compression="gzip", lineSep=RECORD_END.decode()
        )
        return normalize_archives(
            pages.sparkSession, f"{staging_dir}/records", output_dir
        )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract the pages written by `archive_pages` from the output of `read_records`.

    The columns are page_id, url, record_type, refers_to, payload (null for a revisit), and the
    declared_bytes and declared_digest of the full payload.
    """
    with_http_header = with_sql_columns(
        records,
        {"http": f"substring_index(string(block), {literal(RECORD_END.decode())}, 1)"},
    )
    return with_http_header.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        f"IF(record_type = 'response', substring(block, octet_length(http) + {len(RECORD_END) + 1}), NULL) AS payload",
        "bigint(regexp_extract(http, 'Content-Length: ([0-9]+)')) AS declared_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS declared_digest",
    )


def _format_records(df: DataFrame, captured_at: str) -> DataFrame:
    """Format each row as a WARC record string, without the record terminator."""
    http_header = _header_sql(
        "HTTP/1.1 200 OK",
        {"Content-Type": "'text/html; charset=utf-8'", "Content-Length": "size"},
    )
    df = with_sql_columns(df, {"original": "IF(id <=> original, NULL, original)"})
    df = with_sql_columns(
        df, {"block": f"{http_header} || IF(original IS NULL, payload, '')"}
    )
    warc_header = _header_sql(
        "WARC/1.1",
        {
            "WARC-Type": "IF(original IS NULL, 'response', 'revisit')",
            "WARC-Record-ID": _record_id("coalesce(string(id), url, '')"),
            "WARC-Date": literal(captured_at),
            "WARC-Target-URI": r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')",
            "WARC-Payload-Digest": "'sha1:' || digest",
            "WARC-Profile": f"IF(original IS NULL, NULL, '{_REVISIT_PROFILE}')",
            "WARC-Refers-To": _record_id("string(original)"),
            "Page-ID": "id",
            "Refers-To-Page-ID": "original",
            "Content-Type": "'application/http; msgtype=response'",
            "Content-Length": "octet_length(block)",
        },
    )
    return df.selectExpr(f"{warc_header} || block AS record")


def _header_sql(first_line: str, fields: dict[str, str]) -> str:
    """Build SQL for a header and its trailing blank line. Fields with null values are omitted."""
    lines = ", ".join(
        f"'{name}: ' || string({value})" for name, value in fields.items()
    )
    return f"concat_ws({_LINE_END}, '{first_line}', {lines}, '', '')"


def _record_id(name_sql: str) -> str:
    """Build SQL for a name-based UUID, so a revisit record can reference its response without a lookup."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return f"regexp_replace(md5({name_sql} || ':' || digest), '{uuid_pattern}', {literal('<urn:uuid:$1-$2-3$3-8$4-$5>')})"
