"""Mixes sources to target weights by apportioning fixed-size blocks of words.

1. A word budget is split across sources by weight, capped by each source's repeat limit.
2. The budget is divided into equal blocks, allocated to sources by the Sainte-Laguë method.
3. Each source is split into shards of bounded size, and its blocks are allocated to them the same way.
4. Each shard arranges its documents in a seeded circular order (a ring) and selects its quota of
   consecutive blocks, starting from a seeded block. Wrapping around repeats documents, and at most
   two documents per shard are truncated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.sql import (
    with_sql_columns,
    column_list,
    literal,
    aliased_columns,
    quoted,
)
from leadlens.llm.apportionment import allocate_capped_shares, sainte_lague
from leadlens.llm.batches import Columns, Group, map_groups
from leadlens.operators.joins import lookup_join
from leadlens.runtime import materialize, spread
from leadlens.sources.tables import create_summary_df

Weights = Mapping[str | None, float]
Weighting = Callable[[Sequence[str | None]], Weights]

_SPACE = r"\x20\x09-\x0D"

# A source's documents are hashed into this many slots, and a shard is a set of slots.
_SLOTS = 2**14

# For a small corpus, the block size is reduced until sources average this many blocks.
_BLOCKS_PER_SOURCE = 256

_SOURCE_PLAN_SCHEMA = "source string, source_no int, source_size bigint, target double, blocks bigint, shards int"


def repeating_weights(*pattern: float) -> Weighting:
    """Return a weighting function that cycles through `pattern` over the sources in order."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs: DataFrame,
    weights: Weights | Weighting,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    carry: Sequence[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_words: int = 1024,
    shard_words: int = 2**20,
    max_sources: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Select word spans from each row for a mix of `budget_share` times the corpus word count.

    `weights` maps sources to weights; missing sources default to 0. It may also be a function that
    builds that mapping from the sources, sorted by code point with nulls last. More than
    `max_sources` sources raise a ValueError. No word is sampled more than `max_repeats` times.

    Each output row has `document` (a struct of the columns in `carry`, by default all), its `size`
    in words, its source's `source_size` and `target`, the selected word `spans` (start, length), and
    their total length `taken`. The result depends on the rows and the seed, not on partitioning.

    A null source is treated as a separate source. A null or empty text has size 0 and is never
    sampled; a very long text may be truncated. Duplicate rows and rows with a null id are treated
    as ordinary documents. Tied quotients favour the earlier source or shard. Empty input returns
    no rows.
    """
    if budget_share < 0 or min(max_repeats, block_words, shard_words) < 1:
        raise ValueError(
            "The budget must not be negative, and repeats, blocks and shards must be positive."
        )
    text_sql = f"string({quoted(text_column)})"
    id_sql = quoted(id_column)
    sized_docs = spread(docs).selectExpr(
        f"struct({column_list(carry or docs.columns)}) AS document",
        f"string({quoted(source_column)}) AS source",
        f"bigint(coalesce(regexp_count({text_sql}, {literal(f'[^{_SPACE}]+')}), 0)) AS size",
        f"xxhash64({seed}, {id_sql}, {text_sql}) AS draw",
    )
    sized_docs = with_sql_columns(sized_docs, {"slot": f"int(pmod(draw, {_SLOTS}))"})
    slot_sizes = materialize(
        sized_docs.groupBy("source", "slot").agg(*aliased_columns(size="sum(size)"))
    )
    source_sizes = dict(slot_sizes.groupBy("source").sum("size").take(max_sources + 1))
    if len(source_sizes) > max_sources:
        raise ValueError(f"{source_column} names more than {max_sources} sources.")
    block_words, plans = _plan_sources(
        source_sizes, weights, budget_share, max_repeats, block_words, shard_words
    )
    plans_df = F.broadcast(
        create_summary_df(
            docs.sparkSession, plans, _SOURCE_PLAN_SCHEMA
        ).withColumnRenamed("source", "name")
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df.join(plans_df, F.expr("source <=> name")), {"shard": "slot % shards"}
        )

    def plan_shards(source: Group) -> Iterator[Columns]:
        order = np.argsort(source["shard"])
        word_counts = source["size"][order]
        caps = -(-max_repeats * word_counts // block_words)
        quotas = sainte_lague(
            int(source["blocks"][0]), word_counts.tolist(), caps.tolist()
        )
        yield source["source_no"], source["shard"][order], word_counts, np.array(
            quotas, np.int64
        )

    shard_sizes = (
        assign_shards(slot_sizes)
        .groupBy("source_no", "blocks", "shard")
        .agg(*aliased_columns(size="sum(size)"))
    )
    quotas = map_groups(
        shard_sizes,
        ["source_no"],
        plan_shards,
        "source_no int, shard int, ring bigint, quota bigint",
    )
    docs_with_spans = _select_blocks(
        lookup_join(assign_shards(sized_docs), quotas, ["source_no", "shard"]),
        block_words,
        max_repeats,
        seed,
    )
    taken_sql = "aggregate(spans, 0L, (words, span) -> words + span.length) AS taken"
    return docs_with_spans.selectExpr(
        "document", "size", "source_size", "target", "spans", taken_sql
    )


def build_mixed_corpus(mix: DataFrame, text_column: str = "text") -> DataFrame:
    """Explode the output of `mix_sources` into one row per span, with the text sliced to that span."""
    text_sql = f"document.{quoted(text_column)}"
    words_sql = (
        f"regexp_extract_all({text_sql}, {literal(f'[^{_SPACE}]+[{_SPACE}]*')}, 0)"
    )
    span_text_sql = f"IF(length = size, {text_sql}, array_join(slice({words_sql}, int(start) + 1, int(length)), ''))"
    spans = mix.selectExpr("document", "size", "inline(spans)")
    document = F.col("document").withField(quoted(text_column), F.expr(span_text_sql))
    return spans.select(document.alias("document")).select("document.*")


def _plan_sources(
    source_sizes: Mapping[str | None, int],
    weights: Weights | Weighting,
    budget_share: float,
    max_repeats: int,
    block_words: int,
    shard_words: int,
) -> tuple[int, list[dict]]:
    """Return the block size and each source's target word count, block count and shard count."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    shares = [Fraction(str(weights.get(name, 0))) for name in names]
    if any(share < 0 for share in shares):
        raise ValueError("Weights must not be negative.")
    caps = [max_repeats * source_sizes[name] for name in names]
    targets = allocate_capped_shares(
        Fraction(str(budget_share)) * sum(source_sizes.values()), shares, caps
    )
    block_words = max(
        1, min(block_words, sum(targets) // (_BLOCKS_PER_SOURCE * max(1, len(names))))
    )
    block_counts = sainte_lague(
        round(sum(targets) / block_words),
        targets,
        [-(-cap // block_words) for cap in caps],
    )
    return block_words, [
        {
            "source": name,
            "source_no": source_no,
            "source_size": source_sizes[name],
            "target": float(targets[source_no]),
            "blocks": block_counts[source_no],
            "shards": min(_SLOTS, max(1, math.ceil(source_sizes[name] / shard_words))),
        }
        for source_no, name in enumerate(names)
    ]


def _select_blocks(
    df: DataFrame, block_words: int, max_repeats: int, seed: int
) -> DataFrame:
    """Add the `spans` where a document overlaps its shard's selected blocks, one per pass over the shard."""
    cumulative_window = "OVER (PARTITION BY source_no, shard ORDER BY draw ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    df = with_sql_columns(
        df,
        {
            "place": f"sum(size) {cumulative_window} - size",
            "amount": f"least(quota * {block_words}, {max_repeats} * ring)",
        },
    )
    first_block_sql = (
        f"pmod(xxhash64({seed}, source_no, shard), ceil(ring / {block_words}))"
    )
    # Full passes sample every document equally, so start at 0 to avoid splitting one.
    df = with_sql_columns(
        df,
        {
            "begin": f"IF(ring = 0 OR amount % ring = 0, 0, {first_block_sql} * {block_words}) - place"
        },
    )
    start_sql = "greatest(begin - lap * ring, 0)"
    stop_sql = "least(begin + amount - lap * ring, size)"
    spans_sql = f"transform(sequence(0, {max_repeats}), lap -> struct({start_sql} AS start, {stop_sql} - {start_sql} AS length))"
    return with_sql_columns(
        df, {"spans": f"filter({spans_sql}, span -> span.length > 0)"}
    )
