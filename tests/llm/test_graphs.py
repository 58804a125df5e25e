"""Tests for connected components, bucketing and tiling."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from leadlens.llm import buckets
from leadlens.llm.components import connected_components
from leadlens.runtime import materialize
from tests.llm.corpus import reference_connected_components
from tests.support import create_df, records


def test_multilevel_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1200, i) for i in range(1000, 1400)]
        + [(-5, -5), (2**63 - 1, 7)]
    )
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ]
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (3, None)]), links_per_task=120
    )
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, "a bigint, b bigint", [])).isEmpty()


def test_skewed_bucket_is_spread_across_partitions_and_singletons_are_dropped(
    spark, settings_override
):
    settings_override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = F.expr("array(-1L, id + 100000, IF(id < 10, id DIV 2, id + 200000))")
    members_df = buckets.find_shared_buckets(spark.range(20000), keys).withColumn(
        "task", F.spark_partition_id()
    )
    rows = records(members_df)
    assert Counter(row["key"] for row in rows) == {
        -1: 20000,
        **dict.fromkeys(range(5), 2),
    }
    assert len({row["pivot"] for row in rows if row["key"] == -1}) == 1
    assert max(Counter(row["task"] for row in rows).values()) < 4000


def count_tile_pairs(tiles_df):
    """Return the number of comparisons for each pair and the size of the largest tile."""
    rows_by_tile = defaultdict(list)
    for row in records(tiles_df):
        rows_by_tile[row["key"], row["low_block"], row["high_block"]].append(
            (row["id"], row["block"])
        )
    pair_counts = Counter(
        (left_id, right_id)
        for (_, low_block, high_block), rows in rows_by_tile.items()
        for (left_id, left_block), (right_id, right_block) in combinations(
            sorted(rows), 2
        )
        if low_block == high_block or left_block != right_block
    )
    return pair_counts, max(map(len, rows_by_tile.values()))


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    df = spark.range(200).selectExpr("id", "0L AS key", "IF(id < 10, id, 99) AS party")
    pair_counts, max_tile_size = count_tile_pairs(
        buckets.tile_all_pairs(df, materialize, 20)
    )
    assert pair_counts == Counter(combinations(range(200), 2)) and max_tile_size < 70

    cross_group_df = buckets.tile_cross_group_pairs(df, "party", materialize, 20)
    pair_counts, max_tile_size = count_tile_pairs(cross_group_df)
    assert (
        pair_counts
        == Counter(pair for pair in combinations(range(200), 2) if pair[0] < 10)
        and max_tile_size < 70
    )
    assert cross_group_df.filter("party = 99").count() == 190
