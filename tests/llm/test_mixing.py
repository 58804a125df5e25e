"""Tests for apportionment against a reference implementation, and for weighted source mixing."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm.apportionment import allocate_capped_shares, sainte_lague
from leadlens.llm.mixing import mix_sources, build_mixed_corpus, repeating_weights
from tests.llm.corpus import generate_text, make_corpus_table
from tests.support import collect_sorted_tuples


@settings(max_examples=300)
@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=7),
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(seats, parties):
    votes = [vote for vote, _ in parties]
    caps = [cap for _, cap in parties]
    expected = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party, vote in enumerate(votes)
            if vote and expected[party] < caps[party]
        ]:
            expected[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
                )
            ] += 1
    assert sainte_lague(seats, votes, caps) == expected


def test_apportionment_matches_known_values():
    assert sainte_lague(7, [53_000, 24_000, 23_000], [7, 7, 7]) == [3, 2, 2]
    assert sainte_lague(4 * 10**12, [3, 1], [10**13, 10**13]) == [3 * 10**12, 10**12]
    assert allocate_capped_shares(100, [5, 2, 1, 0], [10, 50, 100, 100]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 20]) == [10, 20]


@pytest.fixture(scope="module")
def docs(spark):
    counts = {"B": 20, "a": 300, "é": 60, None: 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, generate_text(i, 50), None, source) for i, source in enumerate(sources)]
    rows += [
        (900, generate_text(0, 10_000), None, "long"),
        (901, None, None, "a"),
        (902, " \n", None, "nothing"),
    ]
    rows[1], rows[2] = rows[0], (None, *rows[2][1:])
    return make_corpus_table(spark, "documents", rows)


def run_mix_sources(docs, **options):
    return mix_sources(
        docs, repeating_weights(5, 2, 1), budget_share=1.5, shard_words=2000, **options
    )


def test_source_totals_are_within_one_block_of_capped_targets(docs):
    rows = run_mix_sources(docs).collect()
    targets = {row.document.source: row.target for row in rows}
    capped_targets = {"B": 2000, "nothing": 0, "é": 6000, None: 2000}
    assert targets == pytest.approx(
        {"a": 70_000 / 3, "long": 35_000 / 3, **capped_targets}
    )
    assert len(rows) == docs.count()
    for source, target in targets.items():
        assert (
            abs(
                sum(row.taken for row in rows if row.document.source == source) - target
            )
            <= 2 * 29
        )
    assert all(
        row.size == len((row.document.text or "").split())
        and 0 <= row.taken <= 2 * row.size
        for row in rows
    )
    assert (
        sum(row.taken % 50 > 0 for row in rows if row.document.source == "a") <= 2 * 8
    )


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    plans = (
        run_mix_sources(docs),
        run_mix_sources(docs.repartition(7)),
        run_mix_sources(docs, seed=1),
    )
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(plan_df.select("document.doc_id", "taken"))
        for plan_df in plans
    )
    assert baseline == repartitioned != reseeded


def test_mixed_corpus_contains_exactly_the_sampled_spans(docs):
    plan_df = mix_sources(docs, {"a": 3, "long": 1}, budget_share=0.5)
    expected = Counter(
        (row.document.doc_id, tuple(row.document.text.split()[start : start + length]))
        for row in plan_df.collect()
        for start, length in row.spans
    )
    mixed_df = build_mixed_corpus(plan_df)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and {row.source for row in rows} == {
        "a",
        "long",
    }
    assert Counter((row.doc_id, tuple(row.text.split())) for row in rows) == expected


def test_raises_when_max_sources_is_exceeded(docs):
    with pytest.raises(ValueError, match="more than 3 sources"):
        run_mix_sources(docs, max_sources=3)
