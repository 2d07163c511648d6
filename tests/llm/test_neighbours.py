import math

import numpy as np
import pytest

from shoptrail.llm.graph import NO_NODE, Graph, GraphConfig
from shoptrail.llm.neighbours import build_index, search
from shoptrail.sources.scratch import materialize
from tests.builders import make_df, collect_rows
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(num_vectors, dimension):
    """Generate random vectors, with a third in one dense cluster and some others in small clusters."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_vectors, dimension))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors[1::12] = (
        vectors[rng.integers(5, size=len(vectors[1::12])) * 3 + 2]
        + 0.001 * vectors[1::12]
    )
    return vectors.astype(np.float32)


@pytest.mark.parametrize("dimension", [2, 48])
def test_beam_search_has_high_recall_and_expands_few_nodes(dimension):
    vectors = make_clustered_vectors(2_000, dimension)
    ids = np.arange(2_000)
    beams, expanded = Graph.build(vectors, GraphConfig()).search(vectors[:100], 64)
    true_neighbours = (
        {vec_id for _, vec_id in brute_force.nearest(ids, vectors, query)}
        for query in range(100)
    )
    assert (
        np.mean(
            [
                len(expected & set(beam[:11]))
                for expected, beam in zip(true_neighbours, beams)
            ]
        )
        >= 9.5
    )
    assert (expanded != NO_NODE).sum(axis=1).mean() < 100


def test_relaxed_pruning_keeps_more_edges_than_strict_pruning():
    collinear_points = np.arange(1.0, 301)[:, None]
    strict, relaxed = (
        Graph.build(collinear_points, GraphConfig(8, 20, relaxation))
        for relaxation in (1.0, 2.0)
    )
    assert (relaxed.edges != NO_NODE).sum() > 1.5 * (strict.edges != NO_NODE).sum()


def test_all_nodes_are_reachable_after_aggressive_pruning():
    vectors = make_clustered_vectors(300, 16)
    beams, _ = Graph.build(vectors, GraphConfig(degree=2, build_width=4)).search(
        vectors[:1], 300
    )
    assert sorted(beams[0]) == list(range(300))


def test_recall_across_shards_and_query_blocks_with_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(1_500, 24)
    ids = np.arange(1_500)
    vectors[2::3] = vectors[2]
    vectors_df = make_df(spark, VECTOR_SCHEMA, zip(ids, vectors.tolist()))
    index_df = materialize(build_index(vectors_df, shard_rows=500))
    assert sorted(sum(collect_rows(index_df, "ids"), [])) == ids.tolist()
    results = sorted(
        collect_rows(
            search(index_df, vectors_df.filter("vec_id < 60"), block_queries=25),
            "query_id",
            "rank",
            "id",
        )
    )
    expected_ids = [
        vec_id
        for query in range(60)
        for _, vec_id in brute_force.nearest(ids, vectors, query)
    ]
    assert (
        np.mean(
            [
                vec_id == expected_id
                for (*_, vec_id), expected_id in zip(results, expected_ids, strict=True)
            ]
        )
        >= 0.95
    )
    assert [vec_id for query, _, vec_id in results if query == 5] == [
        2,
        *range(8, 35, 3),
    ]


def test_search_handles_ties_duplicate_ids_mixed_dimensions_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1, 0]),
        (9, [1, 3]),
        (7, [1, -3]),
        (8, [1, 0]),
        (5, [1, 9]),
        (5, [1, 4]),
        (6, [1e30, 0]),
    ]
    valid_rows += [(20, [1, 1, 1]), (21, [1, 1, 3])]
    invalid_rows = [
        (2, [0, 0]),
        (3, [math.nan, 1]),
        (4, [1, -math.inf]),
        (10, [1, None]),
        (11, None),
        (None, [1, 0]),
    ]
    vectors_df = make_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    queries_df = vectors_df.filter("vec_id IN (1, 2, 3, 20)").union(
        make_df(spark, VECTOR_SCHEMA, [(30, [1])])
    )
    assert sorted(
        collect_rows(search(materialize(build_index(vectors_df)), queries_df))
    ) == [
        (1, 1, 8, 0),
        (1, 2, 7, 3),
        (1, 3, 9, 3),
        (1, 4, 5, 4),
        (1, 5, 6, 1e30),
        (20, 1, 21, 2),
    ]
