"""Detects licence texts and notices by their Dice coefficient against templates, using only Spark SQL.

Text is normalised to lower-case alphanumeric words, so case, punctuation, comment markers and line
wrapping do not matter. A *passage* is any contiguous span of words and may cross lines and paragraphs.
Its Dice coefficient with a template is 2 * shared / (size + template size), over multisets of word
bigrams. A *hit* is an occurrence of a template bigram in a text. Trimming a passage to its outermost
hits can only raise its coefficient, so only hits are shuffled and searched.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.sql import (
    with_sql_columns,
    literal,
    aliased_columns,
    window_clause,
    quoted,
)
from leadlens.llm.license_templates import LEAD_INS, TEMPLATES, Template
from leadlens.operators.joins import lookup_join

MIN_DICE = 0.8

_WORD = literal(r"[\p{L}\p{N}]+")
_LINE_END = literal("\n")

# Passages are grouped by start position into blocks of this many words, bounding group size for long texts.
_BLOCK_WORDS = 1024

# Rows with the same id may contain different texts, and a passage must not span them.
_TEXT_KEY = ("id", "text_hash")


def license_matches(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the best passages that score at least `min_dice`.

    The output columns are the id, first_line (1-based), lines, license, dice and shared (bigram count).

    Passages are selected in descending Dice order, with ties broken by most shared bigrams, then by
    licence name. A passage is dropped if those already selected cover at least half of its words, so
    it is not also reported under similar licences. A notice's lead-in alone does not match a licence.
    Texts are searched in full; null and empty texts have no matches. Rows with the same id, including
    null, count as one document.
    """
    if not 0 < min_dice <= 1 or not templates:
        raise ValueError("There must be a template, and min_dice must lie in (0, 1].")
    texts = docs.selectExpr(
        f"{quoted(id_column)} AS id", f"string({quoted(text_column)}) AS text"
    )
    bigrams = _explode_bigrams(with_sql_columns(texts, {"text_hash": "xxhash64(text)"}))
    hits = lookup_join(
        bigrams, _template_bigrams(docs.sparkSession, templates), ["pair"], "inner"
    )
    matches = _drop_overlapping_passages(
        _find_candidate_passages(hits, Fraction(str(min_dice)))
    )
    return matches.selectExpr(
        f"id AS {quoted(id_column)}",
        "first_line",
        "last_line - first_line + 1 AS lines",
        "license",
        "dice",
        "shared",
    ).distinct()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return, per distinct id, the primary `license` with its `dice` and `first_line`, and all `licenses`.

    The primary licence comes from the `license_matches` passage with the most shared bigrams; ties
    go to the higher coefficient, then the earlier line. `licenses` is sorted and comma-separated.
    With no match it is empty and the other match columns are null. Empty input returns no rows.
    """
    texts = docs.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(text_column)} AS text"
    )
    matches = license_matches(texts, templates, min_dice, "id").selectExpr(
        "id", "license", "struct(-shared, -dice, first_line, license, dice) AS match"
    )
    return (
        matches.unionByName(texts.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *aliased_columns(
                main="min(match)",
                licenses="array_join(sort_array(collect_set(license)), ',')",
            )
        )
        .selectExpr(
            f"id AS {quoted(id_column)}",
            "main.license",
            "main.dice",
            "main.first_line",
            "licenses",
        )
    )


def _normalize_text(text_expr: str) -> str:
    return f"replace(lower({text_expr}), 'licence', 'license')"


def _extract_words(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {_WORD}, 0)"


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per bigram, with its `position`, hash (`pair`) and both words' line numbers."""
    key_columns = [name for name in texts.columns if name != "text"]
    lines = f"split({_normalize_text('text')}, {_LINE_END})"
    tokenized = texts.selectExpr(
        *key_columns, f"transform({lines}, line -> {_extract_words('line')}) AS by_line"
    ).selectExpr(
        *key_columns,
        "flatten(by_line) AS words",
        "flatten(transform(by_line, (line, n) -> array_repeat(n + 1, size(line)))) AS lines",
    )
    bigram = "n AS position, xxhash64(words[n], word) AS pair, lines[n] AS first_line, lines[n + 1] AS last_line"
    return tokenized.selectExpr(
        *key_columns,
        f"inline(transform(slice(words, 2, size(words)), (word, n) -> struct({bigram})))",
    )


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Build a lookup table with one row per template and bigram hash (`pair`).

    `copies` is the bigram's frequency and `size` is the template's total bigram count. `telling` flags
    distinctive bigrams: those not in any lead-in, or all of them if the template has only lead-in bigrams.
    """
    values_sql = ", ".join(
        f"({n}, {literal(name)}, {literal(text)})"
        for n, (name, text) in enumerate(templates)
    )
    bigrams = _explode_bigrams(
        spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS templates(template, license, text)"
        )
    )
    lead_in_bigrams = _explode_bigrams(
        spark.sql(f"SELECT explode({literal(LEAD_INS)}) AS text")
    )
    bigram_counts = (
        bigrams.groupBy("template", "license", "pair")
        .agg(*aliased_columns(copies="int(count(*))"))
        .join(
            lead_in_bigrams.selectExpr("pair", "true AS leads_in").distinct(),
            "pair",
            "left",
        )
    )
    template_window = window_clause(["template"])
    is_distinctive = (
        f"leads_in IS NULL OR every(leads_in IS NOT NULL) {template_window}"
    )
    return with_sql_columns(
        bigram_counts,
        {"size": f"sum(copies) {template_window}", "telling": is_distinctive},
    ).drop("leads_in")


def _find_candidate_passages(hits: DataFrame, min_dice: Fraction) -> DataFrame:
    """Return the highest-scoring passage per template and start position (`first`), if it reaches `min_dice`."""
    numerator, denominator = min_dice.as_integer_ratio()
    # The intersection cannot exceed the smaller multiset, which gives lower and upper bounds on passage length.
    max_length = f"(size * {2 * denominator - numerator} DIV {numerator})"
    blocks = f"sequence(greatest(position - {max_length} + 1, 0) DIV {_BLOCK_WORDS}, position DIV {_BLOCK_WORDS})"
    hits_by_block = (
        with_sql_columns(hits, {"block": f"explode({blocks})"})
        .groupBy(*_TEXT_KEY, "template", "license", "size", "block")
        .agg(
            *aliased_columns(
                by_pair="sort_array(collect_set(struct(pair, position, copies, telling, first_line, last_line)))"
            )
        )
        .filter(
            f"{2 * denominator - numerator}L * size(by_pair) >= {numerator}L * size"
        )
    )

    # A passage containing both a hit and its `earlier` or `later` repeat exceeds the template's count of that bigram.
    repeat_position = (
        "IF(get(by_pair, {0}).pair = hit.pair, by_pair[{0}].position, NULL)".format
    )
    hit_struct = (
        f"struct(hit.position AS position, {repeat_position('n - hit.copies')} AS earlier, {repeat_position('n + hit.copies')} AS later, "
        "hit.telling AS telling, hit.first_line AS first_line, hit.last_line AS last_line)"
    )
    sorted_hits = with_sql_columns(
        hits_by_block,
        {"hits": f"sort_array(transform(by_pair, (hit, n) -> {hit_struct}))"},
    )

    # Skip start positions where including the immediately preceding hit would improve the score.
    start_position = "hits[n].position"
    can_extend_left = f"get(hits, n - 1).position <=> {start_position} - 1 AND coalesce(hits[n - 1].later >= {start_position} + {max_length}, true)"
    start_indices = f"filter(sequence(0, size(hits) - 1), n -> {start_position} DIV {_BLOCK_WORDS} = block AND NOT ({can_extend_left}))"
    shared_count = f"seen.shared + IF(hit.earlier >= {start_position}, 0, 1)"
    has_distinctive = "seen.tells OR hit.telling"
    dice = f"2D * ({shared_count}) / (hit.position + 1 - {start_position} + size)"
    format_passage = "struct({} AS dice, {} AS shared, {} AS first, {} AS last, {} AS first_line, {} AS last_line)".format
    extended_passage = format_passage(
        dice,
        shared_count,
        start_position,
        "hit.position + 1",
        "hits[n].first_line",
        "hit.last_line",
    )
    format_state = "struct({} AS shared, {} AS tells, {} AS best)".format
    next_state = format_state(
        shared_count,
        has_distinctive,
        f"IF(({has_distinctive}) AND {dice} > seen.best.dice, {extended_passage}, seen.best)",
    )
    best_passage = (
        f"aggregate(slice(hits, n + 1, int(least({max_length}, size(hits)))), "
        f"{format_state(0, 'false', format_passage('0D', 0, 0, 0, 0, 0))}, (seen, hit) -> {next_state}, seen -> seen.best)"
    )
    meets_threshold = f"{2 * denominator}L * best.shared >= {numerator}L * (best.last - best.first + size)"
    candidates = f"filter(transform({start_indices}, n -> {best_passage}), best -> {meets_threshold})"
    return sorted_hits.selectExpr(*_TEXT_KEY, "license", f"inline({candidates})")


def _drop_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Greedily select passages by descending score, dropping any at least half covered by those already selected."""
    # Group overlapping passages into chains (gaps and islands) and resolve each chain independently.
    max_previous_end = f"max(last) {window_clause(_TEXT_KEY, ['first'], 'RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    with_chain_starts = with_sql_columns(
        passages, {"opens": f"IF({max_previous_end} >= first, NULL, first)"}
    )
    ranking_struct = "struct(-dice AS loss, -shared AS lack, license, first, last, first_line, last_line, dice, shared)"
    chains = (
        with_sql_columns(
            with_chain_starts,
            {"chain": f"max(opens) {window_clause(_TEXT_KEY, ['first'])}"},
        )
        .groupBy(*_TEXT_KEY, "chain")
        .agg(*aliased_columns(ranked=f"sort_array(collect_set({ranking_struct}))"))
    )
    overlap = "greatest(least(one.last, other.last) - greatest(one.first, other.first) + 1, 0)"
    covered_words = f"aggregate(taken, 0, (words, other) -> words + {overlap})"
    next_selection = f"IF(2 * {covered_words} < one.last - one.first + 1, concat(taken, array(one)), taken)"
    return chains.selectExpr(
        "id",
        f"inline(aggregate(ranked, slice(ranked, 1, 0), (taken, one) -> {next_selection}))",
    )
