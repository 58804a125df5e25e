"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadlens.llm.batches import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 2**19
_REMEMBERED_WORD_BYTES = 32
_WORDS_AT_ONCE = 2048


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batch encoder whose token ids exactly match `tokenizers` with `add_special_tokens=False`.

    A byte-level tokenizer always has a token boundary before a word's leading space, and between a
    letter and a following comma, full stop or newline. Texts are split at these boundaries, and
    per-word token ids are kept in a bounded cache. Other tokenizers encode each text unsplit.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _splits_on_word_boundaries(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Null is treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = (
            _word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_AT_ONCE):
            batch_indices = cache_misses[start : start + _WORDS_AT_ONCE]
            texts = [words[i].decode(errors="replace") for i in batch_indices]
            for i, encoding in zip(
                batch_indices,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                encoded[i] = struct.pack(f"<{len(encoding)}I", *encoding.ids)
            if len(self._known) < _REMEMBERED_WORDS:
                cacheable_indices = (
                    i for i in batch_indices if len(words[i]) <= _REMEMBERED_WORD_BYTES
                )
                self._known.update((words[i], encoded[i]) for i in cacheable_indices)
        return encoded


def _splits_on_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"[ ,.\n]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    current_byte, next_byte = data[:-1], data[1:]
    # In UTF-8, all non-ASCII whitespace starts with one of these lead bytes.
    may_be_space = (
        (next_byte <= 0x20)
        | (next_byte == 0xC2)
        | ((next_byte >= 0xE1) & (next_byte <= 0xE3))
    )
    is_letter = (current_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_byte == ord(" ")) & ~may_be_space
    is_boundary[1:-1] |= is_letter & (
        (next_byte == ord(",")) | (next_byte == ord(".")) | (next_byte == ord("\n"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
