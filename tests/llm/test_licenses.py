"""Tests for license scanning, using known examples and a brute-force reference without pruning."""

import random
import re
import textwrap
from collections import Counter

import numpy as np

from leadlens.llm.license_templates import FULL_TEXTS, TEMPLATES, Template
from leadlens.llm.licenses import license_matches, scan_licenses
from tests.llm.corpus import generate_text, make_corpus_table
from tests.support import get_physical_plan


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def brute_force_license_matches(texts, templates):
    """Return each text's best license and Dice coefficient over all word spans, omitting scores below 0.8."""
    template_bigrams = [(name, Counter(bigrams(text))) for name, text in templates]
    matches = {}
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        (starts, ends), scores = np.triu_indices(len(doc_bigrams) + 1, 1), []
        for name, template_counts in template_bigrams:
            if prefix_sums := {
                pair: np.cumsum([0, *(bigram == pair for bigram in doc_bigrams)])
                for pair in template_counts.keys() & doc_bigrams
            }:
                overlap = sum(
                    np.minimum(counts[ends] - counts[starts], template_counts[pair])
                    for pair, counts in prefix_sums.items()
                )
                dice = 2 * overlap / (ends - starts + template_counts.total())
                scores.append((-dice.max(), -overlap[dice == dice.max()].max(), name))
        if scores and -min(scores)[0] >= 0.8:
            matches[doc_id] = (min(scores)[2], -min(scores)[0])
    return matches


def best_matches(matches_df):
    worst_first = sorted(
        (
            (-row.dice, -row.shared, row.license, row.doc_id)
            for row in matches_df.collect()
        ),
        reverse=True,
    )
    return {doc_id: (name, -neg_dice) for neg_dice, _, name, doc_id in worst_first}


def test_size_pruning_preserves_all_matches(spark):
    rng, texts = random.Random(0), []
    for template in rng.choices(TEMPLATES, k=150) + list(FULL_TEXTS) * 10:
        # Perturb each template by truncating it, padding it or repeating its prefix.
        words = template.text.split()
        num_edits = rng.randint(0, len(words) * 2 // 3)
        texts.append(
            " ".join(
                rng.choice(
                    [
                        words[num_edits:],
                        words + generate_text(0, num_edits).split(),
                        words + words[:num_edits],
                    ]
                )
            )
        )
    expected = brute_force_license_matches(texts, TEMPLATES)
    assert 50 < len(expected) < len(texts)
    assert (
        best_matches(
            license_matches(make_corpus_table(spark, "documents", enumerate(texts)))
        )
        == expected
    )


def test_repeated_bigram_counts_are_capped_at_template_counts(spark):
    rng = random.Random(1)
    templates = [Template("Letters", "a b a b a c a a b c c")]
    texts = [
        " ".join(rng.choices("aaabbccd", k=rng.randint(5, 60))) for _ in range(300)
    ]
    expected = brute_force_license_matches(texts, templates)
    assert 50 < len(expected) < len(texts)
    assert (
        best_matches(
            license_matches(
                make_corpus_table(spark, "documents", enumerate(texts)), templates
            )
        )
        == expected
    )


def test_detects_licenses_next_to_prose_and_within_lines(spark):
    cases = [
        (name, text, separator) for name, text in TEMPLATES for separator in ("\n", " ")
    ]
    rows, expected = [], {}
    for doc_id, (name, text, separator) in enumerate(cases):
        prefix = generate_text(doc_id, 1015 + doc_id % 12) + separator
        rows.append((doc_id, prefix + text + separator + generate_text(-doc_id, 200)))
        expected[doc_id] = (name, 1.0, prefix.count("\n") + 1, name)
    assert {
        row[0]: row[1:]
        for row in scan_licenses(make_corpus_table(spark, "documents", rows)).collect()
    } == expected


def test_adjacent_licenses_are_matched_separately(spark):
    pairs = [(first, second) for first in FULL_TEXTS for second in FULL_TEXTS]
    docs = make_corpus_table(
        spark,
        "documents",
        [(i, f"{first.text} {second.text}") for i, (first, second) in enumerate(pairs)],
    )
    actual = [
        (row.doc_id, row.license, row.dice)
        for row in sorted(license_matches(docs).collect())
    ]
    assert actual == [
        (i, template.license, 1.0) for i, pair in enumerate(pairs) for template in pair
    ]


def test_boilerplate_prefixes_and_fragments_in_separate_rows_do_not_match(spark):
    # The license names are fictitious.
    rows = [
        (1, "SPDX-License-Identifier: Teapot"),
        (2, "This work is licensed under the Teapot Terms."),
    ]
    rows += [(3, "All rights gone"), (3, "No rights reserved")]
    assert license_matches(make_corpus_table(spark, "documents", rows)).collect() == []


def test_detects_rewrapped_headers_at_the_end_of_long_files(spark):
    def format_as_comment(text):
        paragraphs = (
            textwrap.fill(paragraph.upper(), 60) for paragraph in text.split("\n\n")
        )
        return "\r\n".join(
            f" * {line}" for line in "\n\n".join(paragraphs).splitlines()
        )

    code = "\n\n".join(generate_text(i, 10).replace("\n", " ") for i in range(3000))
    docs = make_corpus_table(
        spark,
        "documents",
        [
            (i, f"{code}\n\n{format_as_comment(text)}")
            for i, (_, text) in enumerate(FULL_TEXTS)
        ],
    )
    result_df = scan_licenses(docs)
    assert [row[1:4] for row in sorted(result_df.collect())] == [
        (name, 1.0, 6001) for name, _ in FULL_TEXTS
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_scan_returns_one_row_per_doc_id(spark):
    two_licenses = "All rights reserved.\nsome words\nReleased under the MIT licence."
    tied_licenses = "Released under the MIT License\nReleased under the ISC License"
    rows = [
        (1, None),
        (2, ""),
        (3, "word"),
        (4, two_licenses),
        (4, two_licenses),
        (5, tied_licenses),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    assert {
        row[0]: row[1:]
        for row in scan_licenses(make_corpus_table(spark, "documents", rows)).collect()
    } == {
        **dict.fromkeys([1, 2, 3], (None, None, None, "")),
        4: ("MIT", 1.0, 3, "LicenseRef-All-Rights-Reserved,MIT"),
        5: ("MIT", 1.0, 1, "ISC,MIT"),
        None: ("CC-BY-NC-4.0", 1.0, 1, "CC-BY-NC-4.0"),
    }
