"""Connected components of a graph of any size, by repeated contraction.

Each task contracts a bounded partition of the edges into stars. A node that appears in several
partitions connects their stars, and these connections form a smaller graph that is solved recursively.
Centres are chosen in a new random order at each level, so long chains shrink by a constant factor per level.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.batches import splitmix64
from leadlens.operators.joins import lookup_join
from leadlens.runtime import Store, materialize

LINKS_PER_TASK = 1_000_000


def smallest_reachable(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node reachable over the edges (`left`, `right`)."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return labels


def connected_components(
    edges: DataFrame, store: Store = materialize, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `id` in the edges (a, b) with its `component`: the smallest id reachable from it.

    `edges` is read more than once, so it should be materialized. Edges are undirected and may include
    duplicates and self-loops; those with a null endpoint are ignored. Empty input returns no rows.
    """
    return _compute_components(
        edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").dropna(),
        store,
        links_per_task,
        1,
    )


def _compute_components(
    edges: DataFrame, store: Store, links_per_task: int, level: int
) -> DataFrame:
    num_partitions = math.ceil(edges.count() / links_per_task)
    if num_partitions <= 1:
        return store(
            _contract_local_components(edges.repartition(1), None).withColumnRenamed(
                "centre", "component"
            )
        )
    # Range partitioning co-locates a node's edges but can still split those of a high-degree node.
    endpoint_hashes = [F.xxhash64(F.lit(level), endpoint) for endpoint in ("a", "b")]
    stars = store(
        _contract_local_components(
            edges.repartitionByRange(
                num_partitions, F.least(*endpoint_hashes), F.greatest(*endpoint_hashes)
            ),
            level,
        )
    )
    parents = store(
        stars.groupBy("id").agg(
            F.min_by("centre", F.xxhash64(F.lit(level), "centre")).alias("parent")
        )
    )
    contracted_edges = (
        stars.join(parents, "id")
        .filter("centre <> parent")
        .selectExpr("centre AS a", "parent AS b")
    )
    parent_roots = _compute_components(
        store(contracted_edges.distinct()), store, links_per_task, level + 1
    ).toDF("parent", "top")
    node_roots = store(
        lookup_join(parents, parent_roots, ["parent"]).selectExpr(
            "id", "coalesce(top, parent) AS top"
        )
    )
    component_ids = node_roots.groupBy("top").agg(F.min("id").alias("component"))
    return store(
        lookup_join(node_roots, component_ids, ["top"]).select("id", "component")
    )


def _contract_local_components(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the centre of its partition-local component: a random node, or the smallest if `seed` is None."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if edge_arrays:
            ids, endpoints = np.unique(
                np.concatenate(edge_arrays).ravel(), return_inverse=True
            )
            if seed is not None:
                order = np.argsort(
                    splitmix64(splitmix64(ids.view(np.uint64)) + np.uint64(seed))
                )
                ids = ids[order]
                endpoints = np.argsort(order)[endpoints]
            centres = ids[
                smallest_reachable(len(ids), endpoints[0::2], endpoints[1::2])
            ]
            yield pa.record_batch([ids, centres], names=["id", "centre"])

    return edges.mapInArrow(contract_partition, "id bigint, centre bigint")
