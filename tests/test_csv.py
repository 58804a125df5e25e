"""Tests for CSV I/O: single tables, deliveries and numeric parsing. All edge-case strings are synthetic."""

import csv
import io
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from leadlens.functions.csv_line import join_fields, split_fields
from leadlens.functions.text import NA_TOKENS
from leadlens.operators.parsing import parse_columns
from leadlens.schema import Field
from leadlens.sources.deliveries import Deliveries, read_deliveries, write_deliveries
from tests.support import create_df, records, collect_sorted_tuples

EDGE_CASE_STRINGS = [
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "\r",
    "a\rb",
    "\r\n",
    "\n",
    " ",
    "#",
    "\x00",
    "a\x00",
    "\ufeff",
    "x" * 70_000,
]
TEXT_STRATEGY = st.text(
    st.sampled_from('",\\\r\n \t#aé\x00\U0001f3d6'), max_size=8
) | st.sampled_from(NA_TOKENS)


@given(
    st.lists(
        st.lists(
            st.text(st.sampled_from('",\\ a'), max_size=5), min_size=2, max_size=4
        ),
        min_size=20,
    )
)
@example([['"' * 100_001, "," * 100_000]])
def test_join_and_split_fields_match_stdlib_csv(spark, rows):
    df = create_df(spark, "fields array<string>", [(row,) for row in rows])
    lines_df = df.selectExpr("*", f"{join_fields('fields')} AS line")
    for fields, line, parsed in lines_df.selectExpr(
        "*", split_fields("line")
    ).collect():
        assert fields == parsed == next(csv.reader(io.StringIO(line)))


def test_numeric_parsing_returns_null_for_values_invalid_for_target_type(spark):
    expected = {
        " 35.0 ": (35, 35, 35.0),
        "-3.5e1": (-35, -35, -35.0),
        "35.5": (None, None, 35.5),
        "2147483648": (None, 2**31, 2.0**31),
        "9007199254740993.0": (None, 2**53 + 1, 2.0**53),
        "9007199254740993.5": (None, None, 2.0**53 + 2),
        "-9223372036854775808": (None, -(2**63), -(2.0**63)),
        "9223372036854775808": (None, None, 2.0**63),
        **dict.fromkeys(
            ["21,500", "1d", "1e999", "Infinity", "1\n", ".", "", None],
            (None, None, None),
        ),
    }
    source_by_field = {
        Field(f"as_{dtype}", dtype, ""): "text" for dtype in ("int", "bigint", "double")
    }
    parsed_df = parse_columns(
        create_df(spark, "text string", [(text,) for text in expected]),
        source_by_field,
        ["text"],
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_large_deliveries_are_written_as_part_files_with_headers_and_read_in_splits(
    spark, tmp_path, settings_override
):
    lines = [(i, 1, f"{i},x") for i in range(300)] + [
        (300, 1, "a,b"),
        (301, 1, ""),
        (302, 1, "cr\r"),
        (303, 9, "lost"),
    ]
    deliveries = Deliveries(
        create_df(
            spark,
            "file_id int, header_text string",
            [(1, "a,b"), (2, "\ufeffno,lines")],
        ),
        create_df(spark, "line_id bigint, file_id int, line_text string", lines),
    )
    output_dir = tmp_path / "with space"
    write_deliveries(deliveries, str(output_dir), part_lines=100)
    parts = list(output_dir.glob("file_id=1/**/part-*"))
    assert len(parts) == 4 and all(
        part.read_bytes().startswith(b"a,b\r\n") for part in parts
    )

    settings_override({"spark.sql.files.maxPartitionBytes": "128"})
    headers_df, lines_df = read_deliveries(spark, str(output_dir))
    assert collect_sorted_tuples(headers_df) == [("1", "a,b"), ("2", "\ufeffno,lines")]
    assert sorted(row["line_text"] for row in records(lines_df)) == sorted(
        text for _, _, text in lines[:-1]
    )
    for row in records(lines_df):
        source_path = Path(unquote(urlsplit(row["source_file"]).path))
        assert (
            source_path.read_bytes().decode().split("\r\n")[row["line_id"] - 1]
            == row["line_text"]
        )


def test_standalone_files_use_filename_as_file_id(spark, tmp_path):
    (tmp_path / "north é+1.csv").write_text("\ufeffa,b\n1,2\n")
    (tmp_path / "south.csv").write_text("c\n3")
    headers_df, lines_df = read_deliveries(spark, str(tmp_path))
    assert collect_sorted_tuples(headers_df) == [
        ("north é+1.csv", "a,b"),
        ("south.csv", "c"),
    ]
    assert collect_sorted_tuples(lines_df.select("file_id", "line_text")) == [
        ("north é+1.csv", "1,2"),
        ("south.csv", "3"),
    ]
    assert collect_sorted_tuples(
        read_deliveries(spark, str(tmp_path / "south.csv")).headers
    ) == [("south.csv", "c")]


def test_rejects_delivery_with_mismatched_part_file_headers(spark, tmp_path):
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "north" / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="delivery north have different headers"):
        read_deliveries(spark, str(tmp_path)).headers.collect()
