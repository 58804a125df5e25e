"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlens.llm.mixing import mix_sources, repeating_weights
from leadlens.llm.packing import tokenize_and_chunk
from leadlens.llm.tokenizing import tokenizer_path

MIN_QUALITY = 0.3


def standard_mix(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Mix sources with weights cycling through 5, 2, 1, a budget of 150% of all words, and at most 2 repeats each."""
    return mix_sources(
        docs, repeating_weights(5, 2, 1), budget_share=1.5, max_repeats=2, carry=carry
    )


def standard_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of at most 2,048 byte-level BPE tokens, ending each document with EOS id 1."""
    return tokenize_and_chunk(
        docs,
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=1,
        max_length=2048,
    )
