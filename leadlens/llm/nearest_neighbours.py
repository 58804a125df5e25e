"""Nearest neighbour search by cosine similarity, using randomly rotated one-bit quantization.

Each vector is centred, randomly rotated and quantized to its sign bits. Together with three scalars
per vector, those bits give an unbiased estimate of any cosine similarity and an error bound. Only
vectors whose upper bound reaches a query's k-th best score are rescored exactly.

See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound for
Approximate Nearest Neighbor Search" (2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import with_sql_columns, number_array, quoted
from leadlens.llm.batches import Columns, Group, map_groups, rows_as_binaries
from leadlens.llm.vectors import is_valid_vector, to_unit_vectors
from leadlens.runtime import stage

_CODE_SCHEMA = "code binary, scale float, shift float, error float"
_ESTIMATES_PER_BATCH = 2**21
_COMPONENTS_PER_BATCH = 2**20

# Allows for rounding error in the estimates, which are computed in single precision.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer defined by a centroid and a rotation with orthonormal rows and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        """Create a quantizer with a random rotation into at least `min_bits` dimensions.

        More bits tighten the error bounds.
        """
        n_bits = 64 * math.ceil(max(min_bits, len(centre)) / 64)
        q, r = np.linalg.qr(
            np.random.RandomState(seed).normal(size=(n_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Quantize unit vectors and return their packed codes, scale, shift and standard error."""
        residuals = unit_vectors - self.centre
        n_bits = self.rotation.shape[1]
        rotated = residuals @ self.rotation
        squared_norms = (residuals * residuals).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1))
        scalars = (
            column.astype(np.float32)
            for column in (scale, residuals @ self.centre, error)
        )
        return np.packbits(rotated > 0, axis=1), *scalars

    def estimate(
        self,
        queries: np.ndarray,
        signs: np.ndarray,
        shift: np.ndarray,
        error: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated cosine similarities and their standard errors.

        Rows correspond to the unit vectors in `queries`, and columns to the encoded vectors in
        `signs`, as returned by `scaled_signs`.
        """
        residuals = queries - self.centre
        cosines = (residuals @ self.rotation).astype(np.float32) @ signs.T
        cosines += shift
        cosines += (queries @ self.centre).astype(np.float32)[:, None]
        return cosines, np.outer(
            np.linalg.norm(residuals, axis=1).astype(np.float32), error
        )


def scaled_signs(codes: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Unpack each code bit to plus or minus its vector's scale, ready for matrix multiplication."""
    return np.where(np.unpackbits(codes, axis=1), scale[:, None], -scale[:, None])


@dataclass
class Quantizers:
    """Provides a quantizer per vector dimension. Dimensions missing from `centres` are centred on the origin."""

    centres: Mapping[int, np.ndarray]
    min_bits: int
    seed: int
    _latest: Quantizer | None = field(default=None, init=False, repr=False)

    def of_length(self, dim: int) -> Quantizer:
        """Return the quantizer for vectors of dimension `dim`.

        Rotation matrices are large, so they are built from the seed on demand and only the latest is cached.
        """
        if self._latest is None or len(self._latest.centre) != dim:
            self._latest = Quantizer.around(
                self.centres.get(dim, np.zeros(dim)), self.min_bits, self.seed
            )
        return self._latest


@dataclass(frozen=True)
class OneBitIndex:
    """A vector index of quantizers and a staged table of vectors with their dimension, code and scalars.

    Only vectors of the same dimension are compared. Index and query rows are ignored if their id is
    null, or if their vector is null, is zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """

    quantizers: Quantizers
    entries: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        min_bits: int = 256,
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> OneBitIndex:
        """Build the index, estimating a centroid per vector dimension from a seeded sample of `sample_rows`."""
        vectors = _select_valid_vectors(embeddings, id_column, vector_column)
        sample = (
            vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "vector")
            .limit(sample_rows)
            .toArrow()
        )
        sample_by_dim = groupby(sorted(sample["vector"].to_numpy(), key=len), len)
        quantizers = Quantizers(
            {
                dim: to_unit_vectors(list(group)).mean(axis=0)
                for dim, group in sample_by_dim
            },
            min_bits,
            seed,
        )

        def encode(batch: pa.Array) -> pa.Array:
            parts = []
            for dim, group in groupby(batch.to_numpy(zero_copy_only=False), len):
                codes, *scalars = quantizers.of_length(dim).encode(
                    to_unit_vectors(list(group))
                )
                columns = [rows_as_binaries(codes), *scalars]
                parts.append(
                    pa.StructArray.from_arrays(
                        columns, ["code", "scale", "shift", "error"]
                    )
                )
            return pa.concat_arrays(parts)

        sorted_vectors = _deduplicate_by_id(vectors).sortWithinPartitions("length")
        encoded = sorted_vectors.withColumn(
            "coded", F.arrow_udf(encode, _CODE_SCHEMA)("vector")
        )
        return cls(
            quantizers, stage(encoded.select("id", "vector", "length", "coded.*"))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        deviations: float = 3.0,
        block_rows: int = 2**14,
    ) -> DataFrame:
        """Return up to `k` nearest entries per query as (query_id, rank, vec_id, score).

        The score is the exact cosine similarity in double precision, and ties go to the smaller id.
        An entry is pruned only if its estimate is more than `deviations` standard errors below the
        k-th best score. Each query block is compared with each entry block in a task of bounded
        size, so neither side is broadcast. Returns no rows if either side is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        valid_queries = _deduplicate_by_id(
            _select_valid_vectors(queries, id_column, vector_column)
        )
        entry_counts, query_counts = (
            dict(df.groupBy("length").count().collect())
            for df in (self.entries, valid_queries)
        )
        n_entry_blocks, n_query_blocks = (
            _block_count(counts, block_rows) for counts in (entry_counts, query_counts)
        )

        def assign_tiles(
            df: DataFrame,
            block_column: str,
            n_blocks: str,
            other_column: str,
            n_other_blocks: str,
        ) -> DataFrame:
            return with_sql_columns(
                df,
                {
                    block_column: f"pmod(hash(id), {n_blocks})",
                    other_column: f"explode(sequence(0, {n_other_blocks} - 1))",
                },
            )

        tiles = assign_tiles(
            self.entries, "entry_block", n_entry_blocks, "query_block", n_query_blocks
        ).unionByName(
            assign_tiles(
                valid_queries,
                "query_block",
                n_query_blocks,
                "entry_block",
                n_entry_blocks,
            ),
            allowMissingColumns=True,
        )
        candidates = map_groups(
            with_sql_columns(tiles, {"is_entry": "code IS NOT NULL"}),
            ["length", "entry_block", "query_block"],
            partial(_search_tile, self.quantizers, k, skip_own_id, deviations),
            "query_id bigint, vec_id bigint, score double",
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
            f"rank <= {k}"
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id", f"{quoted(vector_column)} AS vector"
    )
    return vectors.filter(f"id IS NOT NULL AND {is_valid_vector('vector')}")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return (
        vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _block_count(counts_by_dim: Mapping[int, int], block_rows: int) -> str:
    """Build a SQL expression that looks up the number of blocks for a row's vector `length`."""
    block_counts = {
        dim: math.ceil(n_rows / block_rows)
        for dim, n_rows in counts_by_dim.items()
        if n_rows > block_rows
    }
    if not block_counts:
        return "1"
    map_sql = f"map_from_arrays({number_array(list(block_counts))}, {number_array(list(block_counts.values()))})"
    return f"int(coalesce(try_element_at({map_sql}, bigint(length)), 1))"


def _search_tile(
    quantizers: Quantizers, k: int, skip_own_id: bool, deviations: float, tile: Group
) -> Iterator[Columns]:
    is_entry = tile["is_entry"]
    if is_entry.all() or not is_entry.any():
        return
    quantizer = quantizers.of_length(int(tile["length"][0]))
    entries = {name: column[is_entry] for name, column in tile.items()}
    entry_ids = entries["id"]
    entry_vectors = to_unit_vectors(entries["vector"])
    signs = scaled_signs(
        np.frombuffer(b"".join(entries["code"]), np.uint8).reshape(len(entry_ids), -1),
        entries["scale"],
    )
    # Use k + 1 because one of the matches may be the query itself.
    n_best = min(k + 1, len(entry_ids))
    shortlist_size = min(4 * n_best, len(entry_ids))
    query_rows = np.flatnonzero(~is_entry)
    batch_size = max(1, _ESTIMATES_PER_BATCH // len(entry_ids))
    for batch_rows in np.split(
        query_rows, range(batch_size, len(query_rows), batch_size)
    ):
        query_ids = tile["id"][batch_rows]
        query_vectors = to_unit_vectors(tile["vector"][batch_rows])
        estimates, errors = quantizer.estimate(
            query_vectors, signs, entries["shift"], entries["error"]
        )

        shortlist = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        shortlist_scores = _cosines(
            query_vectors,
            np.arange(len(batch_rows)).repeat(shortlist_size),
            entry_vectors,
            shortlist.ravel(),
        )
        thresholds = np.sort(shortlist_scores.reshape(shortlist.shape), axis=1)[
            :, -n_best
        ]

        is_candidate = (
            estimates + deviations * errors >= thresholds[:, None] - _TOLERANCE
        )
        np.put_along_axis(is_candidate, shortlist, True, axis=1)
        query_idx, entry_idx = np.nonzero(is_candidate)
        if skip_own_id:
            is_not_self = query_ids[query_idx] != entry_ids[entry_idx]
            query_idx = query_idx[is_not_self]
            entry_idx = entry_idx[is_not_self]
        scores = _cosines(query_vectors, query_idx, entry_vectors, entry_idx)
        order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield query_ids[query_idx[top_k]], entry_ids[entry_idx[top_k]], scores[top_k]


def _cosines(
    query_vectors: np.ndarray,
    query_idx: np.ndarray,
    entry_vectors: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact cosine similarities for the given pairs of unit vectors.

    Each pair is summed independently, so equal vectors get bit-identical scores.
    """
    scores = np.empty(len(query_idx))
    batch_size = max(1, _COMPONENTS_PER_BATCH // entry_vectors.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (
            query_vectors[query_idx[batch]] * entry_vectors[entry_idx[batch]]
        ).sum(axis=1)
    return scores
