"""Tests for MinHash signatures, multi-index hashing, and near-duplicate clustering against a brute-force reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm.minhash import SignatureScheme, count_equal_columns, shingle_sets
from leadlens.llm.near_duplicates import find_near_duplicates, keep_one_per_group
from tests.llm.corpus import (
    generate_text,
    reference_connected_components,
    make_corpus_table,
)
from tests.support import collect_sorted_tuples


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=24),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    hashed = shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], width)
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert len(set(hashed[0]) & set(hashed[-1])) == len(expected[0] & expected[-1])


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
@pytest.mark.parametrize("bits", [1, 8, 16])
def test_signatures_within_hamming_radius_share_a_key(bits, chunk_errors):
    scheme = SignatureScheme(0.8, bits=bits, chunk_errors=chunk_errors)
    rng = np.random.RandomState(0)
    signatures = rng.randint(2**bits, size=(300, scheme.symbols)).astype(
        scheme.symbol_type
    )
    perturbed = signatures.copy()
    for row in perturbed:
        # Worst case: exceed the error tolerance by exactly one in as many chunks as possible.
        chunks = [scheme.chunks[index] for index in rng.permutation(len(scheme.chunks))]
        row[
            np.concatenate(
                [rng.permutation(chunk)[: chunk_errors + 1] for chunk in chunks]
            )[: scheme.radius]
        ] ^= 1
    assert ((signatures != perturbed).sum(axis=1) == scheme.radius).all()
    assert (scheme.keys(signatures) == scheme.keys(perturbed)).any(axis=1).all()


def test_signature_distances_are_binomial():
    scheme = SignatureScheme(0.8)
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = scheme.signatures(shingle_sets(pa.array(texts), 1))
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.12)
    assert (
        128 - count_equal_columns(signatures[0:40:2], signatures[1:40:2]).diagonal()
        == distances[:20]
    ).all()


@pytest.mark.parametrize(
    ("width", "similarity", "block_rows"), [(3, 0.85, 512), (5, 0.8, 8)]
)
def test_groups_match_brute_force(spark, width, similarity, block_rows):
    rng = random.Random(width)
    texts = [
        apply_random_edits(generate_text(group, 200), rng.randint(0, 7), rng)
        for group in range(12)
        for _ in range(6)
    ]
    texts += [
        apply_random_edits(generate_text("crowd", 150), rng.randint(0, 5), rng)
        for _ in range(120)
    ]
    texts += [
        f"{generate_text('banner', 100)} {generate_text(n, rng.randint(2, 60), 'south')}"
        for n in range(40)
    ]
    texts += [generate_text("drift", 200)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    long_text = generate_text("long", 40_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 50, rng),
        f"{long_text[:100_000]} {generate_text('other end', 20_000)}",
    ]
    texts += [None, None, "", " \n", "One two", "one\tTWO", "one", "É", "é"]
    rng.shuffle(texts)

    sets = [shingles(text, width) for text in texts]
    threshold = Fraction(str(similarity))
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    expected = reference_connected_components(range(len(sets)), edges)

    docs = make_corpus_table(spark, "documents", enumerate(texts))
    groups_df = find_near_duplicates(
        docs, width, SignatureScheme(similarity), block_rows=block_rows
    )
    assert sorted(groups_df.collect()) == [
        (n, len(sets[n]), root, root == n) for n, root in expected.items()
    ]


def test_threshold_is_inclusive_and_duplicate_rows_are_removed(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (None, "twice"),
        (6, "two texts"),
        (6, "twice"),
        (7, "two texts"),
    ]
    docs = make_corpus_table(spark, "documents", rows)
    groups_df = find_near_duplicates(docs)
    assert groups_df.count() == len(rows)
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
        7: 5,
        None: None,
    }
    deduplicated_df = keep_one_per_group(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (1,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]
