"""Tests for cleaning and profiling tables with arbitrary schemas."""

import math

import pytest

from leadlens.functions.sql import literal
from leadlens.functions.text import WHITE_SPACE
from leadlens.operators import cleaning, profiling
from leadlens.schema import CSV_SPEC, SchemaError
from tests.support import create_df, records, collect_sorted_tuples


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\",
        "\\u0041",
        "${spark.app.name}",
        "\x00\r\n",
        "\U0001f3d6",
        "--",
        1e-300,
        -2.5,
        2**40,
        True,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_trims_headers_and_rejects_name_collisions(spark):
    df = spark.range(1).selectExpr("1", "2")
    assert cleaning.trim_headers(df.toDF(" Age\t", " a.b` ")).columns == ["Age", "a.b`"]
    with pytest.raises(SchemaError, match="Age"):
        cleaning.trim_headers(df.toDF("Age", " Age"))


def test_identifiers_are_matched_case_sensitively(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF("CustomerID", "customerid", "Unnamed: 0")
    )
    assert records(cleaning.drop_identifiers(df, CSV_SPEC)) == [{"customerid": 2}]


def test_missing_label_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="ProdTaken"):
        cleaning.clean_rows(spark.range(1).toDF("prodtaken"), CSV_SPEC)


def test_deduplicates_before_dropping_identifiers_and_trimming_whitespace(spark):
    rows = [
        (1, 1.0, "Male", math.nan),
        (1, 1.0, "Male", None),
        (2, 1.0, "Male", None),
        (2, 1.0, " Male", None),
        (3, math.nan, "Male", 1.0),
    ]
    df = create_df(
        spark,
        "CustomerID int, ` ProdTaken` double, Gender string, `net.income` double",
        rows,
    )
    assert (
        collect_sorted_tuples(cleaning.clean_rows(df, CSV_SPEC))
        == [(1, 1.0, "Male", None)] + [(2, 1.0, "Male", None)] * 2
    )


def test_text_is_trimmed_like_str_strip_then_recoded(spark):
    padded = f"{WHITE_SPACE}Fe Male{WHITE_SPACE}"
    cases = {
        padded: "Female",
        "fe male": "fe male",
        "\u200bx ": "\u200bx",
        "x\u00a0": "x",
        " ": "",
        None: None,
    }
    df = create_df(
        spark,
        "id int, Gender string, MaritalStatus int",
        [(i, text, 1) for i, text in enumerate(cases)],
    )
    assert len(WHITE_SPACE) == 29
    assert [
        row[1] for row in collect_sorted_tuples(cleaning.normalize_text(df, CSV_SPEC))
    ] == list(cases.values())


def test_column_with_one_value_and_nulls_is_not_constant(spark):
    df = create_df(
        spark,
        "same int, empty string, sparse int, label int",
        [(1, None, 1, 0), (1, None, None, 0)],
    )
    assert cleaning.drop_constant_columns(df, keep=["label"]).columns == [
        "sparse",
        "label",
    ]
    assert cleaning.drop_constant_columns(df.limit(0), keep=["label"]).columns == [
        "label"
    ]


def test_approximate_profile_is_exact_except_for_distinct_counts(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "IF(id % 2 = 0, double('nan'), (id % 4 - 2) * 0D) AS zero",
        "'x' AS same",
        "string(NULL) AS empty",
    )
    profile = {
        name: stats for name, *stats in profiling.approx_column_profile(df).collect()
    }
    assert profile.pop("id") == [200_000, 0, pytest.approx(200_000, rel=0.03), False]
    assert profile == {
        "zero": [200_000, 100_000, 1, False],
        "same": [200_000, 0, 1, True],
        "empty": [200_000, 200_000, 0, True],
    }
