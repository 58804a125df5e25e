"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute every document's signature in one pass. Deduplicate identical shingle sets to one
   representative.
2. Bucket signatures by every multi-index key, so that all pairs within the radius share a bucket.
   Only the texts of documents in shared buckets are read again.
3. Group those documents by pivot (the `home` column) into shards of bounded size (`room`). Verify
   each shard's candidate pairs on full shingle sets, skipping pairs that are already connected. The
   pivot document is replicated to each of its shards, so a cluster of near-duplicates is merged in
   time linear in its size.
4. Exhaustively search the buckets that still span multiple components and shards, processing a
   large component only once. Verify the resulting candidate pairs the same way, in one verification
   group (`meeting`) per pair of shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import column_list, aliased_columns, quoted
from leadlens.llm import buckets
from leadlens.llm.batches import (
    Columns,
    Group,
    map_groups,
    rows_as_binaries,
    split_text_batches,
    select_texts,
)
from leadlens.llm.components import connected_components
from leadlens.llm.minhash import SignatureScheme, count_equal_columns, shingle_sets
from leadlens.operators.joins import lookup_join
from leadlens.runtime import Store, materialize, spread, workspace

_BUFFER_BYTES = 2**23


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: SignatureScheme = SignatureScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = buckets.BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, `n_shingles`, `component_id` and `kept` flag.

    Documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    `scheme.similarity`. Each connected component is identified by its smallest id, which is kept.

    Texts are never truncated. Null or blank texts are never linked. Rows that share an id are
    treated as one document with the links of all its texts, and each of those rows is returned.
    A row with a null id has no component and is kept. Empty input returns no rows.
    """
    texts = select_texts(docs, id_column, text_column).selectExpr(
        "bigint(id) AS id", "text"
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        hamming_join = _HammingJoin(shingle_words, scheme, block_rows)
        signatures = store(hamming_join.sign(spread(texts)))
        valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
        distinct_sets = store(
            valid_signatures.groupBy("fingerprint").agg(
                *aliased_columns(
                    id="min(id)",
                    last_id="max(id)",
                    n_bytes="max(n_bytes)",
                    signature="first(signature)",
                )
            )
        )
        representatives = distinct_sets.filter("id < last_id").selectExpr(
            "fingerprint", "id AS b"
        )
        exact_match_edges = (
            lookup_join(valid_signatures, representatives, ["fingerprint"], "inner")
            .selectExpr("id AS a", "b")
            .filter("a <> b")
        )
        components = connected_components(
            hamming_join.links(texts, distinct_sets, store).union(exact_match_edges),
            store,
        )
        return materialize(
            signatures.join(components, "id", "left").selectExpr(
                f"id AS {quoted(id_column)}",
                "n_shingles",
                "coalesce(component, id) AS component_id",
                "coalesce(component = id, true) AS kept",
            )
        )


def keep_one_per_group(
    docs: DataFrame, groups: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs` using `groups`, the output of `find_near_duplicates`.

    If several rows share a kept id, the one that sorts first is kept. All rows with a null id are kept.
    """
    keyed_docs = docs.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"struct({column_list(docs.columns)}) AS row",
    )
    id_counts = (
        groups.selectExpr(f"{quoted(id_column)} AS id", "kept")
        .dropna()
        .groupBy("id", "kept")
        .count()
    )
    dropped_or_repeated = materialize(id_counts.filter("NOT kept OR count > 1"))
    deduplicated = lookup_join(
        keyed_docs, dropped_or_repeated.select("id"), ["id"], "anti"
    )
    repeated_ids = dropped_or_repeated.filter("kept").select("id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(keyed_docs, repeated_ids, ["id"], "semi")
            .groupBy("id")
            .agg(F.min("row"))
        )
    return deduplicated.select("row.*")


@dataclass(frozen=True)
class _HammingJoin:
    shingle_words: int
    scheme: SignatureScheme
    block_rows: int

    def sign(self, texts: DataFrame) -> DataFrame:
        """Compute each document's byte size, shingle count, shingle set fingerprint and MinHash signature."""

        def compute_signatures(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                shingles = shingle_sets(batch["text"], self.shingle_words)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "n_bytes": batch["n_bytes"],
                        "n_shingles": pa.array(map(len, shingles), pa.int64()),
                        "fingerprint": pa.array(
                            map(xxhash.xxh3_128_digest, shingles), pa.binary()
                        ),
                        "signature": rows_as_binaries(self.scheme.signatures(shingles)),
                    }
                )

        schema = "id bigint, n_bytes int, n_shingles bigint, fingerprint binary, signature binary"
        return texts.selectExpr("*", "octet_length(text) AS n_bytes").mapInArrow(
            compute_signatures, schema
        )

    def links(
        self, texts: DataFrame, distinct_sets: DataFrame, store: Store
    ) -> DataFrame:
        """Return verified edges (a, b) that form the same components as all edges between distinct sets."""
        members = store(
            buckets.find_shared_buckets(distinct_sets, self._keys("signature"))
        )
        shards = store(self._rooms(members, distinct_sets, store))
        candidate_texts = store(
            lookup_join(texts, shards.select("id"), ["id"], "semi").distinct()
        )

        candidates = shards.selectExpr(
            "room AS meeting", "explode(array(id, home)) AS id"
        ).distinct()
        intra_shard_edges = store(
            self._confirm(
                candidates.withColumn("component", F.col("id")), candidate_texts
            )
        )

        assignments = shards.join(
            connected_components(intra_shard_edges, store), "id", "left"
        )
        assignments = store(
            assignments.selectExpr("id", "room", "coalesce(component, id) AS component")
        )
        assigned_members = store(members.drop("pivot").join(assignments, "id"))
        tiles = buckets.tile_skewed_cross_group_pairs(
            assigned_members, assignments, "component", "room", store, self.block_rows
        )
        cross_shard_candidates = map_groups(
            tiles.join(distinct_sets.select("id", "signature"), "id"),
            ["hosted", *buckets.TILE_KEYS],
            self._search_tile,
            "low_room bigint, high_room bigint, id bigint, component bigint",
        )
        candidates = cross_shard_candidates.selectExpr(
            "xxhash64(low_room, high_room) AS meeting", "id", "component"
        ).distinct()
        return intra_shard_edges.union(
            store(self._confirm(candidates, candidate_texts))
        )

    def _keys(self, signature_column: str) -> Column:
        def compute_keys(signatures: pa.Array) -> pa.Array:
            matrix = self.scheme.keys(
                self.scheme.unpack(signatures.to_numpy(zero_copy_only=False))
            )
            return pa.FixedSizeListArray.from_arrays(
                matrix.ravel(), matrix.shape[1]
            ).cast(pa.list_(pa.int64()))

        return F.arrow_udf(compute_keys, "array<bigint>")(signature_column)

    def _rooms(
        self, members: DataFrame, distinct_sets: DataFrame, store: Store
    ) -> DataFrame:
        """Split each pivot's documents into shards of about `block_rows` rows or `_BUFFER_BYTES` of text."""
        weights = distinct_sets.groupBy("id").agg(
            *aliased_columns(
                weight=f"sum(greatest(n_bytes, {_BUFFER_BYTES // self.block_rows}))"
            )
        )
        assignments = store(buckets.assign_home_pivots(members).join(weights, "id"))
        skewed_pivots = (
            assignments.groupBy("home")
            .agg(*aliased_columns(rooms=f"ceil(sum(weight) / {_BUFFER_BYTES})"))
            .filter("rooms > 1")
        )
        shard_sql = "xxhash64(home, pmod(xxhash64(id), coalesce(rooms, 1)))"
        return lookup_join(assignments, skewed_pivots, ["home"]).selectExpr(
            "id", "home", f"{shard_sql} AS room"
        )

    def _search_tile(self, tile: Group) -> Iterator[Columns]:
        """Find candidate pairs across shards and components, and emit their documents keyed by shard pair."""
        signatures = self.scheme.unpack(tile["signature"])
        shards = tile["room"]
        components = tile["component"]

        def is_new_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_candidate = (
                self._distances(signatures[left], signatures[right])
                <= self.scheme.radius
            )
            is_candidate &= (shards[left, None] != shards[right]) & (
                components[left, None] != components[right]
            )
            if tile["hosted"][0]:
                in_tile_component = components == tile["key"][0]
                is_candidate &= in_tile_component[left, None] | in_tile_component[right]
            elif is_candidate.any():
                # Emit each pair only under its first shared key to avoid duplicates.
                keys = self.scheme.keys(signatures)
                earlier_keys = keys[:, : (keys == tile["key"][0]).any(axis=0).argmax()]
                is_candidate &= (
                    count_equal_columns(earlier_keys[left], earlier_keys[right]) == 0
                )
            return is_candidate

        pairs = np.array(buckets.find_matching_pairs(tile, is_new_candidate))
        if pairs.size:
            shard_ids, shard_idx = np.unique(shards, return_inverse=True)
            has_candidate_in_shard = np.zeros((len(shards), len(shard_ids)), bool)
            has_candidate_in_shard[pairs, shard_idx[pairs[::-1]]] = True
            doc_idx, other_shard_idx = np.nonzero(has_candidate_in_shard)
            low_shard, high_shard = np.sort(
                [shards[doc_idx], shard_ids[other_shard_idx]], axis=0
            )
            yield low_shard, high_shard, tile["id"][doc_idx], components[doc_idx]

    def _confirm(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        candidate_texts = lookup_join(texts, candidates, ["id"], "inner").withColumn(
            "text", F.col("text").cast("binary")
        )
        return map_groups(
            candidate_texts, ["meeting"], self._hold_meeting, "a bigint, b bigint"
        )

    def _hold_meeting(self, candidates: Group) -> Iterator[Columns]:
        """Emit edges for candidate pairs that meet the exact Jaccard threshold and are not yet connected."""
        components = candidates["component"].copy()
        if (components == components[0]).all():
            return
        shingles = shingle_sets(
            pa.array(candidates["text"], pa.large_binary()).view(pa.large_string()),
            self.shingle_words,
        )
        signatures = self.scheme.signatures(shingles)
        within_radius = np.triu(
            self._distances(signatures, signatures) <= self.scheme.radius, 1
        )
        threshold = Fraction(str(self.scheme.similarity))
        edges = []
        for i in np.flatnonzero(within_radius.any(axis=1)):
            for j in np.flatnonzero(within_radius[i] & (components != components[i])):
                if components[j] != components[i] and _meets_jaccard_threshold(
                    shingles[i], shingles[j], threshold
                ):
                    components[components == components[j]] = components[i]
                    edges.append((i, j))
        if edges:
            yield tuple(candidates["id"][np.array(edges).T])

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.scheme.symbols - count_equal_columns(left, right)


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    n_shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return (
        n_shared > 0
        and n_shared * threshold.denominator
        >= (len(merged) - n_shared) * threshold.numerator
    )
