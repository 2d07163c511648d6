"""Approximate nearest neighbour search by Euclidean distance, with one robust-pruned graph per shard of vectors.

The index is a table with one row per graph node, so it can be persisted and reused. Queries are partitioned into
blocks of bounded size and cogrouped with the shards. Each (shard, block) pair runs a beam search, and Spark merges
the top results across shards.

Rows are ignored if their id is null, or if their vector is null, empty or all zeros, or has a null or non-finite
component. Vectors of different dimensions are never neighbours.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from shoptrail.llm.batches import prepare_workers
from shoptrail.llm.graph import BATCH_SIZE, NO_NODE, Graph, GraphConfig
from shoptrail.sources.scratch import materialize

SHARD_ROWS = 8_192
BLOCK_QUERIES = 16_384
SEARCH_WIDTH = 128


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return the distinct valid (`id`, `vector`) pairs, with each vector's `dimension`."""
    element_type = (
        "float"
        if df.schema[vector_col].dataType.elementType == FloatType()
        else "double"
    )
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.distinct().withColumn("dimension", size("vector"))


def _lookup_by_dimension(values_by_dimension: dict[int, int]) -> Column:
    entries = (
        lit(value)
        for entry in ({0: 1} | values_by_dimension).items()
        for value in entry
    )
    return create_map(*entries)[col("dimension")]


def _parts(valid_df: DataFrame, rows_per_partition: int) -> Column:
    """Return the number of partitions for each row's dimension, targeting about `rows_per_partition` rows each."""
    counts = valid_df.groupBy("dimension").count().collect()
    return _lookup_by_dimension(
        {
            dimension: math.ceil(count / rows_per_partition)
            for dimension, count in counts
        }
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return pmod(xxhash64("id", "vector"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: Column) -> Column:
    return explode(sequence(lit(0), num_partitions - 1))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["vector"].combine_chunks())[0].reshape(len(table), -1)


def _build_shard(table: pa.Table, config: GraphConfig) -> pa.Table:
    table = table.sort_by("id")
    vectors, first_rows, row_to_node, id_counts = np.unique(
        _to_matrix(table),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    graph = Graph.build(vectors, config)
    node_indices = np.arange(len(vectors), dtype=np.int32)
    is_edge = graph.edges != NO_NODE
    return pa.table(
        {
            **{
                name: table[name].take(first_rows)
                for name in ("dimension", "shard", "vector")
            },
            "node": node_indices,
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(id_counts),
                table["id"].to_numpy()[row_to_node.argsort(kind="stable")],
            ),
            "edges": pa.ListArray.from_arrays(
                lengths_to_offsets(is_edge.sum(axis=1)), graph.edges[is_edge]
            ),
            "is_entry": np.isin(node_indices, graph.entries),
        }
    )


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    config: GraphConfig = GraphConfig(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index of all valid vectors. Persist the result before searching it.

    Each row is one `node` in the graph for a (`dimension`, `shard`) pair, with its `vector`, the `ids` that share
    that exact vector, its `edges` and an `is_entry` flag. The shard hash includes the id, so a heavily duplicated
    vector does not skew the shards.
    """
    prepare_workers(df.sparkSession)
    valid_df = materialize(_select_valid_vectors(df, id_col, vector_col))
    schema = f"""
        dimension INT, shard INT, vector {valid_df.schema["vector"].dataType.simpleString()},
        node INT, ids ARRAY<BIGINT>, edges ARRAY<INT>, is_entry BOOLEAN"""
    sharded_df = valid_df.withColumn(
        "shard", _hash_partition_id(_parts(valid_df, shard_rows))
    )
    return sharded_df.groupBy("dimension", "shard").applyInArrow(
        lambda shard: _build_shard(shard, config), schema
    )


class _ShardIndex:
    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by("node")
        targets, offsets = flatten_lists(nodes["edges"].combine_chunks())
        edges = np.full((len(nodes), np.diff(offsets).max()), NO_NODE, np.int32)
        edges[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            targets
        )
        self.graph = Graph(
            _to_matrix(nodes), edges, np.flatnonzero(nodes["is_entry"].to_numpy())
        )
        self.ids, self.id_bounds = flatten_lists(nodes["ids"].combine_chunks())

    def nearest(self, queries: pa.Table, count: int, width: int) -> pa.Table:
        """Return the top `count` ids for each query, reranking the nodes in its final beam by exact distance."""
        query_vectors = _to_matrix(queries).astype(np.float64)
        query_ids = queries["id"].to_numpy()
        beams, _ = self.graph.search(query_vectors, width)
        exact_distances = np.column_stack(
            [
                np.sqrt(((self.graph.vectors[nodes] - query_vectors) ** 2).sum(axis=1))
                for nodes in beams.T
            ]
        )
        # A node's ids tie on distance, so only the smallest can qualify. Take one extra in case of a self-match.
        id_counts = np.where(
            beams == NO_NODE, 0, np.minimum(np.diff(self.id_bounds)[beams], count + 1)
        )
        ids = self.ids[concat_ranges(self.id_bounds[beams].ravel(), id_counts.ravel())]
        rows = np.repeat(np.arange(len(query_vectors)), id_counts.sum(axis=1))
        distances = np.repeat(exact_distances, id_counts.ravel())
        order = np.lexsort((ids, distances, rows))
        order = order[ids[order] != query_ids[rows[order]]]
        order = order[
            np.sort(
                np.unique(
                    np.stack([rows[order], ids[order]]), axis=1, return_index=True
                )[1]
            )
        ]
        top_k = order[concat_ranges(0, np.bincount(rows[order])) < count]
        return pa.table(
            {
                "query_id": query_ids[rows[top_k]],
                "id": ids[top_k],
                "distance": distances[top_k],
            }
        )


def search(
    index: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    count: int = 10,
    width: int = SEARCH_WIDTH,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to `count` approximate nearest neighbours per query as `query_id`, `rank`, `id` and `distance`.

    A query's own id is excluded. Distances are exact, in double precision, and ties go to the smaller id. A larger
    beam `width` improves recall. Rows that share an id are treated as one item or query, using the minimum
    distance over their vectors.
    """
    prepare_workers(index.sparkSession)

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return pa.schema(
                {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
            ).empty_table()
        shard = _ShardIndex(nodes)
        batches = (
            block[start : start + BATCH_SIZE]
            for start in range(0, len(block), BATCH_SIZE)
        )
        return pa.concat_tables(
            shard.nearest(batch, count, max(width, count + 1)) for batch in batches
        )

    valid_queries_df = materialize(_select_valid_vectors(queries, id_col, vector_col))
    num_shards = _lookup_by_dimension(
        dict(index.groupBy("dimension").agg(F.max("shard") + 1).collect())
    )
    num_blocks = _parts(valid_queries_df, block_queries)
    cogroup_keys = ["dimension", "shard", "block"]
    shard_results_df = (
        index.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(cogroup_keys)
        .cogroup(
            valid_queries_df.withColumn("block", _hash_partition_id(num_blocks))
            .withColumn("shard", _explode_partition_ids(num_shards))
            .groupBy(cogroup_keys)
        )
        .applyInArrow(search_block, "query_id BIGINT, id BIGINT, distance DOUBLE")
    )
    candidates_df = shard_results_df.groupBy("query_id", "id").agg(
        F.min("distance").alias("distance")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "id", "distance"
    ).filter(col("rank") <= count)
