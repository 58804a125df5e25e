"""Finds near-duplicate embeddings using lattice LSH followed by cosine similarity verification.

Identical vectors are deduplicated into one *point*. Points that share a cell are compared in tiles:
first within their home groups, then across them. Each tile emits the degree of each point and just
enough edges to preserve connectivity, so a dense cluster is counted exactly without materializing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import with_sql_columns, aliased_columns, quoted
from leadlens.llm import buckets
from leadlens.llm.batches import Columns, Group, map_groups
from leadlens.llm.components import connected_components, smallest_reachable
from leadlens.llm.lattice import LatticeHash
from leadlens.llm.vectors import is_valid_vector, to_unit_vectors
from leadlens.runtime import Store, materialize, workspace


def find_embedding_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.98,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    miss: float = 1e-4,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return each row's integer id, number of matching rows (`n_links`), `component_id` and `kept` flag.

    Vectors of the same dimension match if their double-precision cosine similarity is at least `cosine`
    and they have the same value in the `within` column, if given. A pair exactly at the threshold is
    missed with probability about `miss`, and a more similar pair far more rarely. Each component is
    identified by its smallest id, which is the one marked `kept`.

    A row matches nothing if its id or `within` value is null, or if its vector is null, empty or
    zero or has a null or non-finite element. Duplicate rows match each other, and rows with the
    same id share a component. Empty input returns no rows.
    """
    label = quoted(within) if within else "0"
    df = embeddings.selectExpr(
        f"bigint({quoted(id_column)}) AS row_id",
        f"{label} AS label",
        f"{quoted(vector_column)} AS vector",
    )
    is_valid = (
        f"row_id IS NOT NULL AND label IS NOT NULL AND {is_valid_vector('vector')}"
    )
    # Use two 64-bit hashes as the join key, so rows can join to their point without shuffling the vector.
    df = with_sql_columns(
        df,
        {
            "fingerprint": "struct(xxhash64(label, vector) AS a, xxhash64(1, vector, label) AS b)"
        },
    )
    with workspace(embeddings.sparkSession, "embedding-duplicates") as store:
        by_fingerprint = df.filter(is_valid).groupBy("fingerprint")
        points = by_fingerprint.agg(
            *aliased_columns(
                first_id="min(row_id)",
                copies="count(*)",
                vector="first(vector)",
                scope="first(xxhash64(label, size(vector)))",
            )
        )
        points = store(_with_point_ids(points))
        lsh = LatticeHash.plan(cosine, points.count(), miss, seed=seed)
        matches = store(_find_similar_pairs(points, lsh, cosine, block_rows, store))

        degrees = matches.groupBy("id").agg(*aliased_columns(links="sum(links)"))
        point_degrees = points.join(degrees, "id", "left").selectExpr(
            "fingerprint", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        row_fingerprints = df.selectExpr(
            "row_id AS id", f"IF({is_valid}, fingerprint, NULL) AS fingerprint"
        )
        row_degrees = store(
            row_fingerprints.join(
                store(point_degrees.filter("n_links > 0")), "fingerprint", "left"
            ).drop("fingerprint")
        )
        edges = (
            matches.select("a", "b")
            .union(row_degrees.select("id", "first_id"))
            .filter("a <> b")
        )
        return materialize(
            row_degrees.join(
                connected_components(edges, store), "id", "left"
            ).selectExpr(
                f"id AS {quoted(id_column)}",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component, id) AS component_id",
                "coalesce(component = id, true) AS kept",
            )
        )


def _with_point_ids(points: DataFrame) -> DataFrame:
    """Add each point's `id`: its smallest row id, or a fingerprint hash if several points share that row id."""
    return with_sql_columns(
        points,
        {
            "id": "IF(count(*) OVER (PARTITION BY first_id) = 1, first_id, fingerprint.a)"
        },
    )


def _find_similar_pairs(
    points: DataFrame, lsh: LatticeHash, cosine: float, block_rows: int, store: Store
) -> DataFrame:
    """Return, per tile and matched point, its number of matching rows (`links`) and an edge (a, b) between row ids."""
    hashed = store(points.drop("fingerprint").withColumn("cells", _cells(lsh)))
    memberships = store(buckets.find_shared_buckets(hashed, F.col("cells")))
    home_pivots = store(buckets.assign_home_pivots(memberships))
    within_group_tiles = buckets.tile_all_pairs(
        home_pivots.withColumn("key", F.col("home")), store, block_rows
    )
    cross_group_tiles = buckets.tile_cross_group_pairs(
        memberships.drop("pivot").join(home_pivots, "id"), "home", store, block_rows
    )
    tiles = with_sql_columns(within_group_tiles, {"abroad": "0"}).unionByName(
        with_sql_columns(cross_group_tiles, {"abroad": "1"})
    )
    return map_groups(
        tiles.join(hashed, "id"),
        ["abroad", "scope", *buckets.TILE_KEYS],
        partial(_compare_tile, cosine),
        "id bigint, links bigint, a bigint, b bigint",
    )


def _cells(lsh: LatticeHash) -> Column:
    def compute_cell_keys(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.to_numpy(zero_copy_only=False)
        keys = np.empty((len(values), lsh.tables * (1 + lsh.probes)), np.int64)
        for length in np.unique(lengths):
            mask = lengths == length
            keys[mask] = lsh.keys(
                to_unit_vectors(values[mask]), scopes.to_numpy()[mask]
            )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return F.arrow_udf(compute_cell_keys, "array<bigint>")("vector", "scope")


def _compare_tile(cosine: float, tile: Group) -> Iterator[Columns]:
    unit_vectors = to_unit_vectors(tile["vector"])
    home_pivots = tile["home"]

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_mask = unit_vectors[left] @ unit_vectors[right].T >= cosine
        if tile["abroad"][0]:
            match_mask &= home_pivots[left, None] != home_pivots[right]
            if match_mask.any():
                match_mask &= ~_share_smaller_key(
                    np.stack(tile["cells"]), tile["key"][0], left, right
                )
        return match_mask

    left_idx, right_idx = buckets.find_matching_pairs(tile, is_match)
    if len(left_idx):
        degrees = np.zeros(len(unit_vectors), np.int64)
        np.add.at(degrees, left_idx, tile["copies"][right_idx])
        np.add.at(degrees, right_idx, tile["copies"][left_idx])
        centres = tile["first_id"][
            smallest_reachable(len(unit_vectors), left_idx, right_idx)
        ]
        yield [
            column[degrees > 0]
            for column in (tile["id"], degrees, tile["first_id"], centres)
        ]


def _share_smaller_key(
    cells: np.ndarray, key: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that share a cell key smaller than `key`; a pair is counted only under its smallest shared key."""
    row_idx, col_idx = np.nonzero(cells < key)
    _, key_idx, counts = np.unique(
        cells[row_idx, col_idx], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    incidence = np.zeros((len(cells), is_shared.sum()), np.float32)
    incidence[
        row_idx[is_shared[key_idx]],
        (np.cumsum(is_shared) - 1)[key_idx[is_shared[key_idx]]],
    ] = 1
    return incidence[left] @ incidence[right].T > 0
