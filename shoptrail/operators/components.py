"""Connected components that scale to graphs with long paths and high-degree nodes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, xxhash64

from shoptrail.operators.skew import rebalance_by, salted_join, get_max_rows_per_task
from shoptrail.sources.archive import ship_library
from shoptrail.sources.scratch import materialize, materialize_with_cleanup


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node of the edges `a`-`b` and its component's smallest node, as indices into `a` followed by `b`."""
    _, first_indices, inverse = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    a, b = np.split(inverse, 2)
    root = np.arange(len(first_indices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return first_indices, first_indices[root]


def _contract_local_edges(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Run union-find on bounded chunks of edges, and return each node's `root` in every chunk that contains it.

    Nodes are ranked randomly, and the lowest-ranked node of a tree is its root. Edges are sorted by their
    higher-ranked endpoint, so a node's edges mostly share a chunk and a constant fraction of nodes is never a root.
    """
    rows_per_chunk = get_max_rows_per_task(edges.sparkSession)

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(chunk)
        endpoints, (nodes, roots) = np.concatenate(
            [batch["a"], batch["b"]]
        ), find_component_roots(batch["rank_a"], batch["rank_b"])
        return pa.record_batch({"node": endpoints[nodes], "root": endpoints[roots]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= rows_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    # For a fixed seed, this hash is collision-free on 64-bit integers, so ranks are unique.
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    partitioned = rebalance_by(
        ranked.withColumn("higher", greatest("rank_a", "rank_b")), "higher"
    ).coalesce(num_partitions)
    return partitioned.sortWithinPartitions("higher").mapInArrow(
        contract_partition, "node long, root long"
    )


def _label_by_contraction(edges: DataFrame) -> DataFrame:
    levels: list[DataFrame] = []
    edges = materialize(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    while (
        num_partitions := math.ceil(
            edges.count() / get_max_rows_per_task(edges.sparkSession)
        )
    ) > 1:
        memberships = materialize(
            _contract_local_edges(edges, num_partitions, seed=len(levels))
        )
        parents = materialize(
            memberships.groupBy("node").agg(F.min("root").alias("parent"))
        )
        levels.append(parents)
        # A node with multiple roots connects those roots in the contracted graph.
        edges = salted_join(memberships, parents, ["node"]).filter("root != parent")
        edges = materialize(edges.selectExpr("parent AS a", "root AS b").distinct())
    labels = _contract_local_edges(edges, 1, seed=len(levels)).withColumnRenamed(
        "root", "component"
    )
    for parents in reversed(levels):
        parent_labels = salted_join(
            parents,
            materialize(labels).withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
        )
        labels = parent_labels.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`-`b` (64-bit ids) with the id of a representative node of its `component`.

    Each pass contracts nearby nodes into roots and continues on the graph of those roots, which is smaller by a
    constant factor, until it fits in one chunk. The number of passes is logarithmic, and each is cheaper than the last.
    """
    ship_library(edges.sparkSession)
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _label_by_contraction(edges)
    )
