"""Tests for all-or-nothing loading of CSV files. All customer data and CSV errors are synthetic."""

import pytest

from leadlens.jobs.load import load_or_fail, load_sound_files
from leadlens.schema import CSV_SPEC, SchemaError
from leadlens.sources.deliveries import (
    Deliveries,
    read_deliveries,
    write_deliveries_in_order,
)
from tests.support import create_df, read_json_rows, collect_sorted_tuples

HEADER = ",".join(CSV_SPEC.required)
FILES = {
    "plain.csv": f"{HEADER}\n1,1,30\n\n1,1.0,30\n",
    "turned.csv": f"Note,{','.join(reversed(CSV_SPEC.required))}\n{',' * 18}41,0,2\n",
    "quote.csv": f'{HEADER}\n3,1,30\n \n4,1,"cut\n{"," * 20}\n',
    "narrow.csv": "CustomerID\n5\n5,1\n",
    "poor.csv": "CustomerID,prodtaken\n6,1\n",
    "twice.csv": f'{HEADER}, Age\n"\n',
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in FILES.items():
        (tmp_path / "in" / name).write_text(content)
    return tmp_path / "in"


def test_merges_valid_files_by_column_name_and_reports_rejected_files(
    spark, inbox, tmp_path
):
    output_dir = tmp_path / "out"
    assert collect_sorted_tuples(
        load_sound_files(spark, str(inbox), str(output_dir))
    ) == [
        ("narrow.csv", "broken", 3, "too_many_fields", 0, 0),
        ("plain.csv", "loaded", None, None, 2, 2),
        ("poor.csv", "missing_columns", None, None, 0, 0),
        ("quote.csv", "broken", 4, "bad_quoting", 0, 0),
        ("turned.csv", "loaded", None, None, 1, 0),
        ("twice.csv", "unreadable", None, None, 0, 0),
    ]
    merged_df = spark.read.parquet(str(output_dir / "records")).select(
        "file_id", "line_no", "customer_id", "age"
    )
    assert collect_sorted_tuples(merged_df) == [
        ("plain.csv", 2, 1, 30),
        ("plain.csv", 4, 1, 30),
        ("turned.csv", 2, 2, 41),
    ]
    error_line_by_file = {
        row["file_id"]: row["error_line"]
        for row in read_json_rows(output_dir / "refused")
    }
    assert error_line_by_file == {
        "narrow.csv": 3,
        "poor.csv": None,
        "quote.csv": 4,
        "twice.csv": None,
    }

    load_or_fail(spark, str(inbox / "turned.csv"), str(output_dir))
    assert spark.read.parquet(
        str(output_dir / "records")
    ).count() == 1 and not read_json_rows(output_dir / "refused")


@pytest.mark.parametrize(
    ("name", "error", "message"),
    [
        ("absent.csv", FileNotFoundError, "absent.csv"),
        ("quote.csv", SchemaError, "line 4: bad_quoting"),
        ("poor.csv", SchemaError, "ProdTaken"),
        ("twice.csv", SchemaError, "a name twice"),
        ("empty.csv", SchemaError, "is empty"),
    ],
)
def test_invalid_file_raises_and_writes_no_output(
    spark, inbox, tmp_path, name, error, message
):
    (inbox / "empty.csv").touch()
    with pytest.raises(error, match=message):
        load_or_fail(spark, str(inbox / name), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_line_numbers_are_preserved_across_part_files_and_input_splits(
    spark, tmp_path, settings_override
):
    headers_df = create_df(
        spark, "file_id bigint, header_text string", [(1, "a"), (2, "b"), (3, "c")]
    )
    lines = [(1 + n % 2, n**3 - 1000, str(n) if n % 5 else "") for n in range(600)]
    lines_df = create_df(
        spark,
        "file_id bigint, line_id bigint, line_text string",
        [*lines[::-1], (9, 1, "unlisted")],
    )
    write_deliveries_in_order(
        Deliveries(headers_df, lines_df), str(tmp_path), part_lines=20
    )
    assert len(list((tmp_path / "file_id=1").iterdir())) > 10
    settings_override({"spark.sql.files.maxPartitionBytes": "50"})
    deliveries = read_deliveries(spark, str(tmp_path))
    assert collect_sorted_tuples(deliveries.headers) == [
        ("1", "a"),
        ("2", "b"),
        ("3", "c"),
    ]
    expected = [
        (str(file_id), 2 + n // 2, text) for n, (file_id, _, text) in enumerate(lines)
    ]
    assert sorted(
        collect_sorted_tuples(
            deliveries.lines.select("file_id", "line_no", "line_text")
        )
    ) == sorted(expected)
