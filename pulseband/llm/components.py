"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from pulseband.runtime import materialize, ship_package
from pulseband.skew import lookup

EDGES_PER_TASK = 500_000


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite each component as a star, with an edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})


def _contract_local_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Replace the edges in each partition with star edges, in chunks of about `links_per_task` edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, "a long, b long")


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Map each `node` in `edges` (`a`, `b`) to its component's `leader`. A node with no output row is its own leader.

    Each round merges every node into its first neighbour under a new random ordering, then recurses on the contracted
    graph (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). This takes O(log n) rounds.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.filter("a != b").select("a", "b"))
    num_partitions = 1 + edges.count() // links_per_task
    edges = _contract_local_edges(edges.coalesce(num_partitions), links_per_task)
    if num_partitions == 1:
        return edges.toDF("node", "leader")
    edges = materialize(edges)
    neighbours = edges.select(
        explode(array("a", "b")).alias("node"), explode(array("a", "b")).alias("other")
    )
    targets = materialize(
        neighbours.groupBy("node").agg(
            min_by("other", xxhash64("other", lit(depth))).alias("target")
        )
    )
    remapped = materialize(lookup(edges, targets.toDF("a", "new_a"), ["a"], ["b"]))
    remapped = lookup(remapped, targets.toDF("b", "new_b"), ["b"], ["a"])
    contracted = remapped.select(
        greatest("new_a", "new_b").alias("a"), least("new_a", "new_b").alias("b")
    ).distinct()
    leaders = find_connected_components(contracted, links_per_task, depth + 1).toDF(
        "target", "leader"
    )
    with_leaders = lookup(targets, leaders, ["target"], ["node"], "left")
    return with_leaders.select("node", coalesce("leader", "target").alias("leader"))
