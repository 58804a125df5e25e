"""Tests for the command-line interface. All customers are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from leadlens import cli
from leadlens.plans.catalog import QUERIES
from tests.customers import make_customers
from tests.support import (
    read_csv_rows,
    read_json_rows,
    collect_sorted_tuples,
    write_csv_file,
    write_parquet_file,
)


def test_prepare_preserves_csv_column_names(spark, tmp_path, capsys):
    rows = [
        {
            "": i,
            "CustomerID": i,
            "ProdTaken": i % 2,
            "Gender": ["Male", "Fe Male"][i % 3 == 0],
        }
        for i in range(20)
    ]
    cli.main(
        ["prepare", write_csv_file(tmp_path / "customers.csv", rows), str(tmp_path)]
    )
    assert json.loads(capsys.readouterr().out)["removed_identifiers"] == [
        "Unnamed: 0",
        "CustomerID",
    ]
    assert {row["Gender"] for row in read_csv_rows(tmp_path / "train")} == {
        "Male",
        "Female",
    }


def test_files_with_different_headers_are_loaded_into_one_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "north.csv").write_text("CustomerID,Age\n1,30\n2,31,too many\n")
    (tmp_path / "in" / "south.csv").write_text("Gender,CustomerID\nMale,3\n")
    cli.main(["load-files", str(tmp_path / "in"), str(tmp_path)])
    loaded_df = spark.read.parquet(str(tmp_path / "records")).select(
        "file_id", "customer_id", "age", "gender"
    )
    assert collect_sorted_tuples(loaded_df) == [
        ("north.csv", 1, 30, None),
        ("south.csv", 3, None, "Male"),
    ]
    assert pq.read_table(tmp_path / "quarantine")["line_text"].to_pylist() == [
        "2,31,too many"
    ]


def test_load_strict_fails_on_invalid_file_unless_skip_refused_is_set(spark, tmp_path):
    args = [
        "load-strict",
        write_csv_file(tmp_path / "poor.csv", [{"Age": 30}]),
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit, match="poor.csv lacks required columns"):
        cli.main(args)
    cli.main([*args, "--skip-refused"])
    assert [row["status"] for row in read_json_rows(tmp_path / "out" / "refused")] == [
        "missing_columns"
    ]


def test_recalibrate_applies_saved_mappings_to_new_scores(spark, tmp_path):
    labeled_scores = [
        {"run_id": 1, "prod_taken": int(n == 0), "probability": 0.75} for n in range(4)
    ]
    labeled_scores = write_parquet_file(
        tmp_path / "known.parquet",
        "run_id bigint, prod_taken int, probability double",
        labeled_scores,
    )
    new_scores = write_parquet_file(
        tmp_path / "new.parquet",
        "run_id int, probability double",
        [{"run_id": 1, "probability": 0.9}],
    )
    cli.main(["calibrate", labeled_scores, str(tmp_path / "mappings")])
    cli.main(
        ["recalibrate", new_scores, str(tmp_path / "out"), str(tmp_path / "mappings")]
    )
    assert pq.read_table(tmp_path / "out")["calibrated_probability"].to_pylist() == [
        0.25
    ]


def test_runs_query_by_name_and_saves_result(spark, awkward_dir, tmp_path):
    cli.main(["query", "table_shape", awkward_dir, "--save", str(tmp_path / "shape")])
    assert pq.read_table(tmp_path / "shape")["column_count"].to_pylist() == [24]
    assert all(query.__doc__ for query in QUERIES.values())
