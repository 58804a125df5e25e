"""Tests for language identification, boosted trees and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from leadlens.llm.boosting import BoostedTrees, BoostingSettings
from leadlens.llm.language import LanguageIdentifier
from leadlens.llm.quality import STATISTICS, QualityClassifier, text_statistics
from tests.llm.corpus import SYLLABLES, generate_text, make_corpus_table


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["north", *SYLLABLES] * 30
    rows = [
        (i, generate_text(i, 80, language), language)
        for i, language in enumerate(languages)
    ]
    return make_corpus_table(
        spark,
        "documents",
        [*rows, (500, None, "west"), (501, "123", "digits"), (502, "unlabelled", None)],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, texts_per_language=20)


def identify_languages(spark, identifier, texts):
    return [
        row[1:]
        for row in sorted(
            identifier.identify(
                make_corpus_table(spark, "documents", enumerate(texts))
            ).collect()
        )
    ]


def test_identifies_language_of_unseen_texts_regardless_of_length_or_case(
    spark, identifier
):
    cases = [
        (generate_text(f"new{size}", size, language), language)
        for size in (8, 60, 20_000)
        for language in SYLLABLES
    ]
    cases += [(text.upper(), language) for text, language in cases]
    cases += [
        (
            generate_text(1, 2000, "north") + " " + generate_text(1, 20_000, "south"),
            "south",
        )
    ]
    predictions = identify_languages(spark, identifier, [text for text, _ in cases])
    assert [(name, rejected) for name, _, rejected in predictions] == [
        (language, False) for _, language in cases
    ]
    assert all(0 < score < 1 for _, score, _ in predictions)


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, identifier
):
    predictions = identify_languages(
        spark, identifier, [None, "", "12 + 3 — ½", "x", "漢字"]
    )
    assert predictions == [("und", 0.0, True)] * 3 + [("north", 0.0, True)] * 2
    duplicates_df = make_corpus_table(
        spark, "documents", [(1, "x"), (1, "x"), (None, "x")]
    )
    assert identifier.identify(duplicates_df).count() == 3


def test_dictionaries_do_not_depend_on_partitioning(labelled, identifier):
    assert list(identifier.dictionaries) == ["north", "east", "south"]
    assert (
        LanguageIdentifier.fit(labelled.repartition(5), texts_per_language=20)
        == identifier
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(labelled, max_languages=2)


def test_trees_learn_interaction_and_vectorized_scores_match_tree_traversal():
    samples = np.random.RandomState(0).rand(4000, 5)
    labels = ((samples[:, 1] > 0.3) ^ (samples[:, 3] > 0.6)).astype(float)
    model = BoostedTrees.fit(
        samples[:3000], labels[:3000], BoostingSettings(trees=25, depth=3)
    )
    probabilities = model.chances(samples[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for row, probability in zip(samples[3000:3020], probabilities):
        log_odds = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_statistics_for_short_and_blank_texts():
    statistics = text_statistics(pa.array(["Ab ab 12.\nAb ab 12.\n#", None, "", " \n"]))
    stats_by_name = dict(zip(STATISTICS, statistics[0]))
    assert [
        stats_by_name[name] * 21 for name in ("upper_case", "digits", "symbols")
    ] == pytest.approx([2, 4, 1])
    assert [
        stats_by_name[name]
        for name in ("distinct_words", "distinct_lines", "finished_lines")
    ] == [4 / 7, 2 / 3, 2 / 3]
    assert not statistics[1:3].any() and np.isfinite(statistics).all()


def test_quality_classifier_learns_from_bounded_sample_of_noisy_labels(spark):
    def make_text(i):
        # Every third document is synthetic low-quality text.
        return (
            generate_text(i, 30 + i)
            if i % 3
            else generate_text(i, 30 + i).replace(" ", "### ")
        )

    docs = make_corpus_table(
        spark,
        "documents",
        [
            *((i, make_text(i)) for i in range(400)),
            (1, make_text(1)),
            (None, ""),
            (400, None),
        ],
    )
    label_rows = [(i, int(i % 3 > 0)) for i in range(300)] + [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (None, 1),
        (900, 0),
    ]
    labels_df = make_corpus_table(spark, "labels", label_rows)
    classifier = QualityClassifier.fit(docs, labels_df, max_examples=150)
    rows = classifier.classify(docs).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 403 and all(0 < row.score < 1 for row in rows)
    assert [rows_by_id[i].predicted for i in range(300, 400)] == [
        int(i % 3 > 0) for i in range(300, 400)
    ]
    assert rows_by_id[None].score == rows_by_id[400].score

    refitted = QualityClassifier.fit(docs.repartition(3), labels_df, max_examples=150)
    assert np.array_equal(refitted.trees.leaves, classifier.trees.leaves)
    low_quality_suffix_df = make_corpus_table(
        spark, "documents", [(1, generate_text(1, 2000) + make_text(30_000))]
    )
    assert classifier.classify(low_quality_suffix_df).first().predicted == 0


def test_quality_score_defaults_to_one_half_without_labels(spark):
    docs = make_corpus_table(spark, "documents", [(1, "some text")])
    assert QualityClassifier.fit(docs, make_corpus_table(spark, "labels", [])).classify(
        docs
    ).collect() == [(1, 0.5, 1)]
