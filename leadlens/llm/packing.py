"""Packs documents into training sequences by power-of-two decomposition.

Each document is split into chunks following the binary decomposition of its token count, and chunks
are bucketed by length. Each chunk is one sequence, so there is no padding and no sequence crosses a
document boundary. A batch is sampled from a single bucket.

See Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence Length
Curriculum" (2024).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadlens.functions.sql import column_list
from leadlens.llm.batches import unflatten_bytes, split_text_batches, select_texts
from leadlens.llm.tokenizing import ID_TYPE, TextEncoder
from leadlens.operators.ranking import with_hash_range_buckets, with_row_numbers
from leadlens.runtime import share, spread, stage

# A sequence id stores the position in this many low bits and the bucket in the bits above.
POSITION_BITS = 48


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and split it into chunks, longest first, without a shuffle.

    Returns one row per chunk with the integer id, `start`, `length`, `doc_tokens`, and `ids` as
    little-endian uint32 values. Every token belongs to exactly one chunk. A long text yields as many
    chunks of `max_length` as fit. A null or empty text yields one chunk containing only `end_id`.
    Duplicate rows and rows with a null id are chunked like any other. Empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    # Broadcast the vocabulary so executors need no tokenizer file and keep it in memory across tasks.
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_file))

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
            token_counts = np.diff(doc_offsets) + 1
            doc_idx, lengths = chunk_lengths(token_counts, max_length)
            chunk_offsets = np.r_[0, np.cumsum(lengths)]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_idx),
                    "start": chunk_offsets[:-1]
                    - (np.cumsum(token_counts) - token_counts)[doc_idx],
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": unflatten_bytes(
                        token_ids.view(np.uint8), chunk_offsets * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = select_texts(docs, id_column, text_column).selectExpr(
        "bigint(id) AS id", "text"
    )
    chunks = spread(texts).mapInArrow(
        chunk_documents,
        "id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    return chunks.withColumnRenamed("id", id_column)


def chunk_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // lengths
    chunk_counts[:, 1:] %= 2
    return np.arange(len(token_counts)).repeat(chunk_counts.sum(axis=1)), np.tile(
        lengths, len(token_counts)
    ).repeat(chunk_counts.ravel())


def bucket_sequences(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each chunk a `bucket` (log2 of its length), `position`, `sequence_id` and `offset` (0).

    Positions are contiguous from 0, in a seeded order that does not depend on partitioning, so
    `position DIV n` identifies batches of n sequences. Identical chunks get consecutive positions.
    No bucket has to pass through a single task. Other columns are preserved.
    """
    added_columns = ("bucket", "position", "sequence_id", "offset")
    passthrough_sql = column_list(
        name for name in chunks.columns if name.lower() not in added_columns
    )
    hashed = stage(
        chunks.selectExpr(
            f"struct({passthrough_sql}) AS piece",
            "bit_count(length - 1) AS bucket",
            f"xxhash64({seed}, {passthrough_sql}) AS draw",
        )
    )
    numbered = with_row_numbers(
        with_hash_range_buckets(hashed, "draw"), ["bucket"], ["draw"], "number"
    )
    return numbered.selectExpr(
        "piece.*",
        "bucket",
        "number - 1 AS position",
        f"shiftleft(bigint(bucket), {POSITION_BITS}) + number - 1 AS sequence_id",
        "0L AS offset",
    )
