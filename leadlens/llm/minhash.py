"""Word shingles, their b-bit MinHash signatures, and a multi-index over those signatures.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from leadlens.llm.batches import splitmix64

_CELLS_PER_BATCH = 2**22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words yields one shingle of all its words. A null or blank text yields an empty set.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = np.r_[0, np.cumsum(is_word)][token_lists.offsets.to_numpy()]
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_word]
    ]
    shingles = _hash_shingles(word_hashes, width)
    return [
        (
            _deduplicate_sorted(shingles[start : stop - width + 1])
            if stop - start >= width
            else _hash_shingles(word_hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(offsets)
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes
    for offset in range(1, width):
        hashes = splitmix64(hashes[:-1]) + word_hashes[offset:]
    return hashes


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def count_equal_columns(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the equal columns for every pair of a row in `left` and a row in `right`."""
    counts = np.empty((len(left), len(right)), np.int16)
    batch_size = max(1, _CELLS_PER_BATCH // max(1, right.size))
    for start in range(0, len(left), batch_size):
        match_bits = np.packbits(
            left[start : start + batch_size, None] == right, axis=2
        )
        counts[start : start + batch_size] = np.bitwise_count(match_bits).sum(
            axis=2, dtype=np.int16
        )
    return counts


@dataclass(frozen=True)
class SignatureScheme:
    """Computes signatures of `symbols` MinHash values of `bits` bits each, and their multi-index keys.

    The Hamming distance between two signatures is the number of symbols that differ. `radius` is the
    smallest distance that sets with a Jaccard similarity of exactly `similarity` exceed with
    probability below `miss`; more similar sets exceed it far less often. Any two signatures within
    the radius are guaranteed to share a key.
    """

    similarity: float = 0.8
    symbols: int = 128
    bits: int = 8
    chunk_errors: int = 1
    miss: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or not 1 <= self.bits <= 16:
            raise ValueError(
                "The similarity must lie in (0, 1], and a symbol must have 1 to 16 bits."
            )
        if min(map(len, self.chunks)) <= self.chunk_errors:
            raise ValueError(
                f"{self.symbols} symbols are too few for a similarity of {self.similarity}."
            )

    @cached_property
    def radius(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        p_mismatch = (1 - self.similarity) * (1 - 2**-self.bits)
        n = self.symbols
        cdf = accumulate(
            math.comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
            for d in range(n + 1)
        )
        return next(
            (
                distance
                for distance, probability in enumerate(cdf)
                if probability >= 1 - self.miss
            ),
            n,
        )

    @property
    def chunks(self) -> list[np.ndarray]:
        """The symbol positions in each chunk.

        By the pigeonhole principle, any pair within the radius has a chunk with at most
        `chunk_errors` mismatches.
        """
        return np.array_split(
            np.arange(self.symbols), self.radius // (self.chunk_errors + 1) + 1
        )

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest unsigned dtype that holds a symbol."""
        return np.min_scalar_type(2**self.bits - 1)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set. An empty set gets all zeros."""
        sizes = np.array([len(hashes) for hashes in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = (
            np.random.RandomState(self.seed).randint(
                2**32, size=self.symbols, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.zeros((len(sets), self.symbols), np.uint64)
        permuted = np.empty_like(hashes)
        for position, multiplier in enumerate(multipliers):
            minhashes[sizes > 0, position] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return (splitmix64(minhashes) >> np.uint64(64 - self.bits)).astype(
            self.symbol_type
        )

    def unpack(self, signatures: Iterable[bytes]) -> np.ndarray:
        """Deserialize binary signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), self.symbol_type).reshape(
            -1, self.symbols
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute bucket keys by hashing each chunk once per combination of `chunk_errors` masked positions."""
        chunk_starts, chunk_indices, masked_positions = self._key_layout
        position_salts = np.arange(1, self.symbols + 1, dtype=np.uint64) << np.uint64(
            self.bits
        )
        hashes = splitmix64(position_salts + signatures)
        bucket_keys = np.add.reduceat(hashes, chunk_starts, axis=1)[
            :, chunk_indices
        ] - hashes[:, masked_positions].sum(axis=2)
        return np.ascontiguousarray(bucket_keys).view(np.int64)

    @cached_property
    def _key_layout(self) -> tuple[list[int], np.ndarray, np.ndarray]:
        key_specs = [
            (chunk_index, positions)
            for chunk_index, chunk in enumerate(self.chunks)
            for positions in combinations(chunk, self.chunk_errors)
        ]
        chunk_indices, masked_positions = zip(*key_specs)
        return (
            [chunk[0] for chunk in self.chunks],
            np.array(chunk_indices),
            np.array(masked_positions, np.intp),
        )
