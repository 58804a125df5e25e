"""Tests for URL rule matching and the statistical properties of host reputation estimates."""

import numpy as np
import pytest

from leadlens.llm.url_filter import HostReputation, Rule, beta_lower_bound, filter_urls
from tests.llm.corpus import make_corpus_table, with_conflicting_columns
from tests.support import create_df


def fit(spark, counts, extra_rows=()):
    rows = [
        (f"http://{host}/", n < num_bad)
        for host, (num_bad, num_pages) in counts.items()
        for n in range(num_pages)
    ]
    return HostReputation.fit(
        with_conflicting_columns(
            create_df(spark, "url string, bad boolean", [*rows, *extra_rows])
        )
    )


def test_longest_matching_rule_applies_and_edge_case_urls_are_parsed(spark):
    rules = [
        Rule("block", "net"),
        Rule("allow", "example.net", "/en/"),
        Rule("block", "example.net", "/en/"),
    ]
    long_path = "/" + "x" * 100_000
    cases = {
        "https://A.Example.NET/en/Page?q=/#top": (
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net" + long_path: ("net", long_path, "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://É.planet/a\nb#://c": ("É.planet", "/a\nb", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = make_corpus_table(
        spark, "pages", [*enumerate(cases), (8, None), (None, None)]
    )
    rows = filter_urls(pages, fit(spark, {}), rules).collect()
    assert len(rows) == len(cases) + 2
    assert {row[0]: row[1:5] for row in rows} == {
        **dict(enumerate(cases.values())),
        None: cases[None],
    }


def test_hosts_with_few_observations_shrink_toward_domain_prior(spark):
    # All hosts are synthetic.
    counts = {
        f"h{host}.site{site}.co.uk": ((host + site) % 4, 20)
        for site in range(8)
        for host in range(4)
    }
    counts |= {f"h{host}.spam.co.uk": (20 - host % 3, 20) for host in range(6)}
    counts |= {
        "once.site0.co.uk": (1, 1),
        "hacked.site1.co.uk": (3000, 3000),
        "10.0.0.1": (40, 40),
    }
    expected = {
        "h0.spam.co.uk": "block",
        "user@h0.spam.co.uk.:8080": "block",
        "hacked.site1.co.uk": "block",
        "10.0.0.1": "block",
        "once.site0.co.uk": "allow",
        "new.site1.co.uk": "allow",
        "new.spam.co.uk": "allow",
        "unknown.co.uk": "allow",
        "unknown.test": "allow",
    }
    reputation = fit(spark, counts, [(None, True), ("http://unknown.test/", None)])
    pages = make_corpus_table(
        spark, "pages", [(0, f"https://{host}/page") for host in expected]
    )
    rows_by_host = {row.host: row for row in filter_urls(pages, reputation).collect()}
    assert {host: row.verdict for host, row in rows_by_host.items()} == expected
    assert (
        rows_by_host["new.site1.co.uk"].bad_rate < 0.4
        and rows_by_host["new.spam.co.uk"].bad_rate > 0.7
    )
    assert all(
        0 <= row.bad_rate_bound <= row.bad_rate <= 1 for row in rows_by_host.values()
    )


def test_recovers_prior_strength_and_blocks_unseen_hosts_of_bad_domains(spark):
    rng, counts = np.random.RandomState(0), {}
    for site, rate in enumerate(np.linspace(0.1, 0.9, 30)):
        for host in range(30):
            counts[f"h{host}.site{site}.test"] = (
                rng.binomial(25, rng.beta(20 * rate, 20 * (1 - rate))),
                25,
            )
    reputation = fit(spark, counts)
    assert reputation.strengths["site"] == pytest.approx(20, rel=0.25)
    pages = make_corpus_table(
        spark, "pages", [(site, f"http://new.site{site}.test/") for site in (0, 29)]
    )
    assert [
        row.verdict for row in sorted(filter_urls(pages, reputation).collect())
    ] == ["allow", "block"]


def test_posterior_bound_is_close_to_the_true_quantile(spark):
    shapes = [
        (0.5, 10.5),
        (1.5, 1.0),
        (2.0, 8.0),
        (9.0, 2.0),
        (30.5, 0.5),
        (400.0, 600.0),
        (1e9, 1e9),
    ]
    bounds = (
        create_df(spark, "a double, b double", shapes)
        .selectExpr("*", beta_lower_bound("a", "b", 0.95))
        .collect()
    )
    for a, b, bound in bounds:
        assert bound == pytest.approx(
            np.quantile(np.random.RandomState(0).beta(a, b, 200_000), 0.05), abs=0.01
        )
