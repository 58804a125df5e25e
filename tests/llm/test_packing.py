"""Tests for per-word tokenization against the reference tokenizer, and for sequence packing round trips."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadlens.llm import tokenizing
from leadlens.llm.packing import bucket_sequences, tokenize_and_chunk, chunk_lengths
from leadlens.llm.tokenizing import TextEncoder, tokenizer_path
from tests.llm.corpus import generate_text, make_corpus_table
from tests.support import get_physical_plan, collect_sorted_tuples

FRAGMENTS = [
    *"aZs1é漢🙂'.,!@[ \t\r\n\x00\x1c\x85\xa0   　",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join),
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_token_ids_match()


def test_token_ids_are_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    path = tokenizer_path("byte_bpe_50k.json")
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for seed, language in enumerate(["north", "north", "east", "south", "north"]):
        text = f"{generate_text(seed, 3000, language)} {'long' * 500}"
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_invalid_utf8_is_encoded_as_replacement_characters():
    path = tokenizer_path("byte_bpe_50k.json")
    # These byte strings are intentionally invalid UTF-8.
    malformed = [b"one \xff two\xc3", b"\xa9 three four"]
    ids, offsets = TextEncoder(path).encode(pa.array(malformed).view(pa.string()))
    expected = Tokenizer.from_file(path).encode_batch(
        [text.decode(errors="replace") for text in malformed]
    )
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


def test_chunk_lengths_are_powers_of_two_up_to_max_length():
    row_indices, lengths = chunk_lengths(np.array([1, 8, 23]), 8)
    assert list(zip(row_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 2),
        (2, 1),
    ]


def test_chunks_reconstruct_documents_and_bucket_positions_are_contiguous(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 30_000, "east"),
        None: "no id",
        **{n: generate_text(n, n) for n in range(4, 60)},
    }
    docs = make_corpus_table(spark, "documents", [*texts.items(), (7, texts[7])])
    chunks_df = tokenize_and_chunk(docs, path, end_id=1, max_length=256)
    packed_df = bucket_sequences(chunks_df)
    rows = packed_df.collect()

    tokens_by_doc = defaultdict(dict)
    positions_by_bucket = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for row in rows:
        assert (
            row.length == 2**row.bucket == len(row.ids) // 4 <= 256 and row.offset == 0
        )
        tokens_by_doc[row.doc_id].update(
            enumerate(np.frombuffer(row.ids, "<u4"), row.start)
        )
        positions_by_bucket[row.bucket].append(row.position)
    for doc_id, text in texts.items():
        assert tokens_by_doc[doc_id] == dict(
            enumerate([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        )
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)
    assert sum(row.length for row in rows) == sum(
        map(len, tokens_by_doc.values())
    ) + len(tokens_by_doc[7])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_bucket.values()
    )
    assert max(Counter(row.sequence_id for row in rows).values()) == 1
    assert collect_sorted_tuples(
        bucket_sequences(chunks_df.repartition(3))
    ) == collect_sorted_tuples(packed_df)
    assert "SinglePartition" not in get_physical_plan(packed_df)


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(
            make_corpus_table(spark, "documents", []),
            tokenizer_path("byte_bpe_50k.json"),
            1,
            max_length=1000,
        )
