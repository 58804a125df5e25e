"""Tests for lattice hashing, embedding deduplication and one-bit quantized search against brute force."""

import numpy as np
import pytest

from leadlens.llm.embedding_duplicates import find_embedding_duplicates
from leadlens.llm.lattice import ROOTS, LatticeHash, nearest_points
from leadlens.llm.nearest_neighbours import OneBitIndex, Quantizer, scaled_signs
from leadlens.llm.vectors import to_unit_vectors
from tests.llm.corpus import reference_connected_components, make_corpus_table
from tests.support import get_physical_plan, collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def test_decoding_finds_the_nearest_lattice_point():
    coordinates = np.random.RandomState(0).uniform(-5, 5, (5000, 8))
    points = nearest_points(coordinates)
    assert len(ROOTS) == 240
    assert (points.sum(axis=1) % 2 == 0).all() and (
        points % 1 == points[:, :1] % 1
    ).all()
    assert ((coordinates - points) @ ROOTS.T).max() <= 1


def test_hashes_collide_at_similarity_threshold_and_rarely_for_unrelated_pairs():
    rng, count = np.random.RandomState(1), 5000
    base, noise = (to_unit_vectors(rng.normal(size=(count, 64))) for _ in range(2))
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * to_unit_vectors(
        noise - (noise * base).sum(axis=1)[:, None] * base
    )
    hasher = LatticeHash.plan(0.98, rows=50_000)
    keys, similar_keys, unrelated_keys = (
        hasher.keys(vectors, np.zeros(count, np.int64))
        for vectors in (base, similar, noise)
    )
    assert hasher.tables > 1
    assert (keys[:, :, None] == similar_keys[:, None]).any(axis=(1, 2)).mean() > 0.999
    assert (keys[:, :, None] == unrelated_keys[:, None]).any(axis=(1, 2)).mean() < 0.002


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_edge_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.RandomState(block_rows)
    centroids = rng.normal(size=(60, 32))[
        np.r_[np.zeros(150, int), rng.randint(60, size=250)]
    ]
    vectors = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0.05, 0.2, (400, 1))
    ).astype(np.float32)
    vectors[100:130] = vectors[100]
    labels = (rng.rand(400) < 0.2).astype(int)
    ids = rng.permutation(400)
    unit_vectors = to_unit_vectors(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    components = reference_connected_components(ids, ids[np.argwhere(adjacency)])

    embeddings_df = make_corpus_table(
        spark, "embeddings", zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    result_df = find_embedding_duplicates(
        embeddings_df, within="label", block_rows=block_rows, miss=1e-6
    )
    assert sorted(result_df.collect()) == sorted(
        (i, sum(row), components[i], components[i] == i)
        for i, row in zip(ids, adjacency)
    )


def test_invalid_vectors_are_unmatched_and_duplicates_match_each_other(spark):
    rows = [(10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e30, 2e30], 0),
        (None, [1.0, 2.0], 0),
    ]
    rows += [
        (3, [1.0, 2.0], None),
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], 1),
        (6, [1.0, 2.0, 0.0], 0),
    ]
    rows += [(2, [-1.0, 0.0], 0), (7, [-2.0, 0.0], 0)]
    result_df = find_embedding_duplicates(
        make_corpus_table(spark, "embeddings", rows), within="label"
    )
    assert result_df.count() == len(rows)
    assert collect_sorted_tuples(result_df.filter("n_links > 0 OR NOT kept")) == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 1, 1, False),
        (2, 2, 1, False),
        (7, 1, 1, False),
    ]


def test_quantizer_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.RandomState(2)
    unit_vectors, queries = (
        to_unit_vectors(rng.normal(0.5, 1, (count, 48))) for count in (2000, 50)
    )
    quantizer = Quantizer.around(unit_vectors.mean(axis=0), 256, seed=0)
    codes, scale, shift, error = quantizer.encode(unit_vectors)
    estimates, errors = quantizer.estimate(
        queries, scaled_signs(codes, scale), shift, error
    )
    z_scores = (estimates - queries @ unit_vectors.T) / errors
    assert codes.shape == (2000, 32)
    assert abs(z_scores.mean()) < 0.02 and 0.9 < z_scores.std() < 1.05
    assert (z_scores < -3).mean() < 0.003


def test_blockwise_search_has_high_recall_and_exact_scores(spark):
    vectors = np.random.RandomState(3).normal(size=(3000, 64)).astype(np.float32)
    similarities = to_unit_vectors(vectors) @ to_unit_vectors(vectors).T - 2 * np.eye(
        3000
    )
    embeddings_df = make_corpus_table(spark, "embeddings", enumerate(vectors.tolist()))
    result_df = OneBitIndex.build(embeddings_df, sample_rows=500).search(
        embeddings_df.filter("vec_id % 3 = 0"), block_rows=700
    )
    actual = result_df.collect()
    nearest = (-similarities).argsort(axis=1)[:, :5]
    expected = {
        (query_id, rank, i)
        for query_id in range(0, 3000, 3)
        for rank, i in enumerate(nearest[query_id], 1)
    }
    assert len(actual) == len(expected) and len(
        expected & {row[:3] for row in actual}
    ) > 0.99 * len(expected)
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in actual
    )
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("sample_rows", [4096, 1])
def test_search_finds_neighbours_of_the_same_dimension(spark, sample_rows):
    rng = np.random.RandomState(4)
    dims = rng.permutation([16] * 90 + [3] * 30 + [300] * 4 + [7])
    vectors = [rng.normal(size=dim).astype(np.float32) for dim in dims]
    unit_vectors = [to_unit_vectors([vector])[0] for vector in vectors]
    expected = {}
    for query_id, query in enumerate(unit_vectors):
        candidates = sorted(
            (-query @ other, i)
            for i, other in enumerate(unit_vectors)
            if i != query_id and len(other) == len(query)
        )
        expected |= {
            (query_id, rank, i): -neg_score
            for rank, (neg_score, i) in enumerate(candidates[:5], 1)
        }
    embeddings_df = make_corpus_table(
        spark, "embeddings", enumerate(vector.tolist() for vector in vectors)
    )
    actual = (
        OneBitIndex.build(embeddings_df, sample_rows=sample_rows)
        .search(embeddings_df, block_rows=40)
        .collect()
    )
    assert {row[:3]: row.score for row in actual} == pytest.approx(expected, abs=1e-12)


def test_empty_index_returns_no_neighbours(spark):
    embeddings_df = make_corpus_table(spark, "embeddings", [(1, [1.0, 0.0])])
    assert (
        OneBitIndex.build(embeddings_df.filter("vec_id < 0"))
        .search(embeddings_df)
        .collect()
        == []
    )


def test_search_breaks_ties_by_id_and_skips_invalid_rows(spark):
    rows = [
        (10 + i, vector) for i, vector in enumerate([*INVALID_VECTORS, [1.0, 0.0, 0.0]])
    ]
    rows += [(i, [2.0, 0.0]) for i in (3, 2, 2, 1, None)] + [(0, [0.0, 1.0])]
    embeddings_df = make_corpus_table(spark, "embeddings", rows)
    index = OneBitIndex.build(embeddings_df)
    result_df = index.search(embeddings_df.filter("vec_id = 2 OR vec_id >= 10"))
    assert collect_sorted_tuples(result_df) == [
        (2, 1, 1, 1.0),
        (2, 2, 3, 1.0),
        (2, 3, 0, 0.0),
    ]
    assert collect_sorted_tuples(
        index.search(embeddings_df.filter("vec_id = 0"), k=1, skip_own_id=False)
    ) == [(0, 1, 0, 1.0)]
