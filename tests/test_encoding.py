"""Tests for exact statistics and feature vectors, using NumPy as the reference."""

import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from leadlens.operators import encoding, joins, statistics
from leadlens.operators.distributions import compute_numeric_distributions
from leadlens.operators.encoding import FeatureEncoder, FeatureRoles, select_features
from leadlens.schema import SchemaError
from tests.support import create_df


def collect_feature_vectors(encoder, df):
    return {
        row.id: row.features.toArray().tolist()
        for row in encoder.vectorize(encoder.encode(df)).collect()
    }


@given(
    st.lists(
        st.sampled_from([None, math.nan, math.inf, 7.0]) | st.floats(-1e6, 1e6),
        min_size=20,
        max_size=300,
    )
)
@example([1.0, 2.0, 3.0, 10.0, None])
@example([1e9 + 2.0**-i for i in range(-15, 24)])
def test_numeric_statistics_match_numpy(spark, values):
    df = create_df(spark, "x double", [(v,) for v in [*values, 5.0]])
    distribution = compute_numeric_distributions(df, ["x"], exact_parts=10)[0, "x"]
    finite = sorted(v for v in [*values, 5.0] if v is not None and math.isfinite(v))
    imputed = finite + [np.median(finite)] * (len(values) + 1 - len(finite))
    assert distribution.median == np.median(finite)
    assert distribution.filled_moments() == pytest.approx(
        (np.mean(imputed), np.std(imputed))
    )
    assert distribution.quantiles(10) == sorted(
        {finite[math.ceil(k * len(finite) / 10) - 1] for k in range(1, 10)}
    )


@pytest.mark.parametrize("unit", [1e300, 1e-200])
def test_scaling_avoids_variance_overflow_and_underflow(spark, unit):
    df = create_df(
        spark, "id int, x double", enumerate([-unit, -unit, 3 * unit, 3 * unit])
    )
    vectors = collect_feature_vectors(
        FeatureEncoder.fit(df, FeatureRoles(("x",), ())), df
    )
    assert [vectors[row_id][0] for row_id in range(4)] == pytest.approx([-1, -1, 1, 1])


def test_approximate_quantiles_are_within_rank_error_tolerance(spark):
    df = spark.range(0, 300_000, 1, 16).selectExpr(
        "id * 7919 % 300000 AS x", "double('nan') AS empty"
    )
    for name, percentile, count, estimate in statistics.approx_quantiles(
        df, ["x", "empty"], [1, 50, 99]
    ).collect():
        assert (count, estimate) == (
            (300_000, pytest.approx(3000 * percentile, abs=300))
            if name == "x"
            else (0, None)
        )


def test_feature_roles_are_inferred_from_column_types(spark):
    df = spark.range(1).selectExpr(
        "id", "true AS flag", "1.5 AS price", "'a' AS word", "current_date() AS day"
    )
    assert select_features(df, exclude=["id", "day"]) == (("flag", "price"), ("word",))
    with pytest.raises(SchemaError, match="day:date"):
        select_features(df)


def test_vectors_contain_scaled_numeric_then_one_hot_features(spark):
    schema = (
        "id int, x int, same boolean, no_number double, no_text string, word string"
    )
    train_rows = [
        (i, x, True, None, None, word)
        for i, (x, word) in enumerate(zip([1, 2, 3, 10], "baba"))
    ]
    encoder = FeatureEncoder.fit(
        create_df(spark, schema, train_rows),
        select_features(create_df(spark, schema, []), ["id"]),
    )
    test_rows = [
        (0, 4, True, 1.0, "t", "b"),
        (1, None, None, None, None, None),
        (2, 10, False, None, None, "z"),
    ]
    std = math.sqrt(12.5)
    assert collect_feature_vectors(encoder, create_df(spark, schema, test_rows)) == {
        0: [0, 0, 0, 1],
        1: [pytest.approx(-1.5 / std), 0, 1, 0],
        2: [pytest.approx(6 / std), -1, 0, 0],
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_large_vocabulary_uses_lookup_table_and_preserves_all_categories(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    categories = sorted(f"note {i}" for i in range(3 * encoding.MAX_INLINE_CATEGORIES))
    schema = "id int, word string"
    train_df = create_df(spark, schema, enumerate(categories + [categories[5]] * 200))
    encoder = FeatureEncoder.fit(train_df, FeatureRoles(("id",), ("word",)))
    assert encoder.texts[0].categories is None and encoder.width == 1 + len(categories)
    vectors = collect_feature_vectors(
        encoder,
        create_df(spark, schema, [*enumerate(categories), (-1, None), (-2, "new")]),
    )
    one_hot_indices = {
        row_id: np.flatnonzero(vector[1:]).tolist()
        for row_id, vector in vectors.items()
    }
    assert one_hot_indices == {i: [i] for i in range(len(categories))} | {
        -1: [5],
        -2: [],
    }
    assert {len(vector) for vector in vectors.values()} == {encoder.width}
