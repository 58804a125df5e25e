"""Batch jobs, tested through their output files. All customer records and CSV errors are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadlens.forest.settings import ForestSettings
from leadlens.jobs.prepare_files import prepare_files
from leadlens.jobs.score import score_requests
from leadlens.operators.profiling import MAX_CLASSES
from leadlens.schema import Field, TableSpec
from tests.customers import SCHEMA, make_customers
from tests.support import (
    read_csv_rows,
    read_json_rows,
    collect_sorted_tuples,
    write_csv_file,
    write_parquet_file,
)

SPEC = TableSpec(
    "prod_taken", ("id",), ("id", "prod_taken", "age"), {"product": {"Deluxe": "Basic"}}
)
FORM_FIELDS = [
    Field("age", "int", "Age"),
    Field("income", "double", "Income"),
    Field("passport", "int", "Passport"),
]
CANDIDATES = [ForestSettings(1, max_depth=1), ForestSettings(12, min_samples_split=10)]


@pytest.fixture
def raw_path(spark, tmp_path):
    rows = [row | {"campaign": "coast"} for row in make_customers(500)]
    rows += rows[:10] + [
        {"id": 500, "campaign": "other"},
        {"id": 501, "prod_taken": 2, "campaign": " coast"},
    ]
    return write_parquet_file(
        tmp_path / "raw.parquet", f"{SCHEMA}, campaign string", rows
    )


@pytest.fixture
def deliveries(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines = [f'{i},{int(i % 4 == 0)},{20 + i},"a, ""b""",Deluxe' for i in range(19)]
    lines += [
        '19,0,NA,"a, ""b""", King',
        '19.0,0,,"a, ""b""", King',
        "20,,1",
        "",
        '21,1,"cut',
        "22,1,1,1,1,1",
    ]
    (input_dir / "good.csv").write_text(
        "\n".join(["id, prod_taken ,age,note,product", *lines])
    )
    (input_dir / "poor.csv").write_text("id,Age\n1,30\n")
    (input_dir / "twice.csv").write_text("id,id\n1,2\n")
    return str(input_dir)


def test_prepare_files_partitions_csv_output_by_input_file(spark, tmp_path, deliveries):
    def run_job():
        prepare_files(spark, deliveries, str(tmp_path), SPEC)
        return [
            read_csv_rows(tmp_path / split / "file_id=good.csv")
            for split in ("train", "test")
        ]

    train_rows, test_rows = run_job()
    assert list(train_rows[0]) == ["prod_taken", "age", "product"]
    label_counts = [
        Counter(float(row["prod_taken"]) for row in rows)
        for rows in (train_rows, test_rows)
    ]
    assert label_counts == [{0: 12, 1: 4}, {0: 3, 1: 1}]
    assert Counter(row["product"] for row in train_rows + test_rows) == {
        "Basic": 19,
        "King": 1,
    }
    summaries = {row["file_id"]: row for row in read_json_rows(tmp_path / "summary")}
    assert sorted(summaries["good.csv"]["test_labels"].values()) == [1, 3]
    assert (
        not summaries["poor.csv"]["prepared"]
        and not (tmp_path / "train" / "file_id=poor.csv").exists()
    )
    assert run_job() == [train_rows, test_rows]


def test_file_with_shifted_columns_keeps_all_rows_and_caps_summary_labels(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    write_csv_file(
        tmp_path / "in" / "shifted.csv",
        [{"prod_taken": n, "age": n % 2} for n in range(1500)],
    )
    write_csv_file(tmp_path / "in" / "single.csv", [{"prod_taken": 1, "age": 30}])
    shifted, single = sorted(
        prepare_files(spark, str(tmp_path / "in"), str(tmp_path), SPEC).collect()
    )
    assert (shifted.train_shape, shifted.test_shape) == ([1200, 2], [300, 2])
    assert (len(shifted.train_labels), len(shifted.test_labels)) == (MAX_CLASSES, 300)
    assert (single.clean_shape, single.train_shape, single.train_labels) == (
        [1, 1],
        [0, 1],
        {},
    )
    assert Counter(
        row["row_count"] for row in read_json_rows(tmp_path / "label_counts")
    ) == {1: 1501}
