"""URL filtering by explicit allow/block rules, falling back to host reputation.

Labelled pages provide bad and total page counts per host. Rates based on few labels are noisy, so
they are smoothed with hierarchical beta-binomial priors: each host is shrunk towards its registered
domain, each domain towards its suffix, and each suffix towards the global rate. The prior strength
at each level is estimated from the overdispersion among siblings. A host is blocked only if the
lower credible bound of its bad rate exceeds the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    is_in,
    quoted,
)
from leadlens.operators.joins import lookup_join
from leadlens.runtime import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("site", "domain", "suffix")

# Prior strength is a pseudo-count of pages. The default applies when there are no siblings to compare;
# otherwise the estimate is clamped to the limits.
_DEFAULT_STRENGTH = 10.0
_STRENGTH_LIMITS = (1.0, 1000.0)


class Rule(NamedTuple):
    """Allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class HostReputation:
    """Host reputation model: the global bad rate, plus a prior strength and a table of page counts per level."""

    overall: float
    strengths: dict[str, float]
    evidence: dict[str, DataFrame]
    suffixes: Sequence[str]

    @classmethod
    def fit(
        cls,
        labels: DataFrame,
        url_column: str = "url",
        bad_column: str = "bad",
        suffixes: Sequence[str] = SUFFIXES,
    ) -> HostReputation:
        """Fit the model on all labelled pages, counting each row as one observation.

        Rows with a null label or no host are ignored. With no usable rows, every host gets a bad
        rate of 0.5 with a wide posterior.
        """
        labelled = labels.selectExpr(
            f"{_host(quoted(url_column))} AS host",
            f"boolean({quoted(bad_column)}) AS bad",
        )
        hosts = labelled.groupBy("host").agg(
            *aliased_columns(bad="double(count_if(bad))", pages="double(count(bad))")
        )
        nodes = _with_host_levels(
            hosts.filter("host <> '' AND pages > 0"), suffixes
        ).selectExpr("*", "'' AS web")
        strengths, evidence = {}, {}
        for i, (level, parent) in enumerate(pairwise((*_LEVELS, "web"))):
            nodes = nodes.groupBy(*_LEVELS[i:], "web").agg(
                *aliased_columns(bad="sum(bad)", pages="sum(pages)")
            )
            nodes = materialize(nodes)
            strengths[level] = _estimate_prior_strength(nodes, parent)
            evidence[level] = nodes.select(level, "bad", "pages")
            # Pages within a node are correlated. Use effective sample sizes so a large host cannot dominate its domain.
            design_effect = (
                f"(1 + greatest(pages - 1, 0) / {literal(strengths[level] + 1)})"
            )
            nodes = with_sql_columns(
                nodes,
                {column: f"{column} / {design_effect}" for column in ("bad", "pages")},
            )
        global_rate = nodes.selectExpr(
            "coalesce((sum(bad) + 0.5) / (sum(pages) + 1), 0.5D)"
        ).collect()[0][0]
        return cls(global_rate, strengths, evidence, suffixes)

    def rate(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Return each row's `host`, posterior mean `bad_rate` and lower credible bound `bad_rate_bound`."""
        scored = with_sql_columns(
            _with_host_levels(hosts.select("host"), self.suffixes),
            {"bad_rate": literal(self.overall)},
        )
        for level in reversed(_LEVELS):
            strength = literal(self.strengths[level])
            scored = with_sql_columns(
                lookup_join(scored, self.evidence[level], [level]),
                {"weight": f"coalesce(pages, 0) + {strength}"},
            )
            scored = with_sql_columns(
                scored,
                {"bad_rate": f"(coalesce(bad, 0) + {strength} * bad_rate) / weight"},
            )
            scored = scored.drop("bad", "pages")
        # A pseudo-count of 0.5 per class keeps the posterior proper when a host's pages are all good or all bad.
        lower_bound = beta_lower_bound(
            "(weight * bad_rate + 0.5)", "(weight * (1 - bad_rate) + 0.5)", confidence
        )
        return scored.selectExpr(
            "host", "bad_rate", f"least(bad_rate, {lower_bound}) AS bad_rate_bound"
        )


def filter_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule` and `verdict`, with the host's `bad_rate` and `bad_rate_bound`.

    The longest matching rule applies, with ties broken by list order. If no rule matches, the verdict
    is `block` when the host's bad rate exceeds `max_bad_rate` at the given `confidence`, else `allow`.
    Unlabelled hosts fall back to the rate of their domain, then their suffix, then the global rate.

    The host is parsed after the first `://`, with ASCII letters lower-cased, and the path runs up to
    `?` or `#`. If the URL is null or has no `://`, both are empty and the host is treated as unknown.
    Duplicate rows, null ids and very long URLs are processed normally. Empty input returns no rows.
    """
    if (
        any(rule.verdict not in ("allow", "block") for rule in rules)
        or not 0.5 <= confidence < 1
    ):
        raise ValueError(
            "A rule must allow or block, and the confidence must lie in [0.5, 1)."
        )
    url = quoted(url_column)
    parsed = pages.selectExpr(
        f"{quoted(id_column)} AS id",
        f"{_host(url)} AS host",
        f"{_url_part(url, 2)} AS path",
    )
    scored = lookup_join(
        parsed, reputation.rate(parsed.select("host").distinct(), confidence), ["host"]
    )
    return with_sql_columns(scored, {"rule": _match_longest_rule(rules)}).selectExpr(
        f"id AS {quoted(id_column)}",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, IF(bad_rate_bound > {literal(max_bad_rate)}, 'block', 'allow')) AS verdict",
        "bad_rate",
        "bad_rate_bound",
    )


def beta_lower_bound(alpha: str, beta: str, confidence: float) -> str:
    """Build a SQL expression for the one-sided lower bound of Beta(alpha, beta) at the given confidence.

    Inverts Paulson's (1942) cube-root approximation, which requires both shape parameters to be at least 0.5.
    """
    z = literal(NormalDist().inv_cdf(confidence))
    a = f"(1 / (9 * {alpha}))"
    b = f"(1 / (9 * {beta}))"
    sqrt_term = f"sqrt(greatest(pow(1 - {a}, 2) * {b} + pow(1 - {b}, 2) * {a} - pow({z}, 2) * {a} * {b}, 0))"
    ratio = f"pow(greatest(pow(1 - {a}, 2) - pow({z}, 2) * {a}, 0) / ((1 - {a}) * (1 - {b}) + {z} * {sqrt_term}), 3)"
    return f"(1 - {beta} / ({beta} + {alpha} * {ratio}))"


def _url_part(url: str, group: int) -> str:
    return f"coalesce(regexp_extract({url}, '://([^/?#]*)([^?#]*)', {group}), '')"


def _host(url: str) -> str:
    return f"translate({_url_part(url, 1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _with_host_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add `site` (the host without userinfo, port or trailing dot), its registered `domain` and public `suffix`."""
    sites = with_sql_columns(
        hosts, {"site": r"regexp_replace(host, '^.*@|[.]?(:[0-9]*)?\\z', '')"}
    )
    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    tail = "substring_index(site, '.', -({}))".format
    match_lengths = (
        f"IF({is_in(tail(n), suffixes)}, {n}, 1)" for n in range(1, max_labels + 1)
    )
    sites = with_sql_columns(
        sites, {"labels": f"greatest(1, {', '.join(match_lengths)})"}
    )
    is_ip_address = r"site RLIKE '^([0-9.]+\\z|\\[)'"
    domain = f"IF({is_ip_address}, site, {tail('labels + 1')})"
    suffix = f"IF({is_ip_address}, '[]', {tail('labels')})"
    return with_sql_columns(sites, {"domain": domain, "suffix": suffix}).drop("labels")


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the parent prior's pseudo-count of pages by the method of moments, pooled over sibling groups."""
    sibling_stats = nodes.groupBy(parent).agg(
        *aliased_columns(
            freedom="count(*) - 1",
            scatter="sum(bad * bad / pages) - pow(sum(bad), 2) / sum(pages)",
            variance="sum(bad) / sum(pages) * (1 - sum(bad) / sum(pages))",
            reach="sum(pages) - sum(pages * pages) / sum(pages)",
        )
    )
    moments = ("sum(scatter - variance * freedom)", "sum(variance * (reach - freedom))")
    overdispersion, scale = (
        sibling_stats.filter("freedom > 0").selectExpr(*moments).collect()[0]
    )
    if scale is None or scale < 1e-9:
        return _DEFAULT_STRENGTH
    min_strength, max_strength = _STRENGTH_LIMITS
    return (
        min(max(scale / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )


def _match_longest_rule(rules: Sequence[Rule]) -> str:
    cases = ["WHEN false THEN struct('' AS name, '' AS verdict)"]
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        condition = f"endswith('.' || host, {literal('.' + host.lower())}) AND startswith(path, {literal(path)})"
        cases.append(
            f"WHEN {condition} THEN struct({literal(host + path)} AS name, {literal(verdict)} AS verdict)"
        )
    return f"CASE {' '.join(cases)} END"
