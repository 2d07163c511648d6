import random

import pytest

from shoptrail.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    spanning_edges,
    candidate_tile_pairs,
    with_fingerprints,
)
from shoptrail.operators.components import connected_components
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import prose, make_documents_df


def make_chained_fingerprints(spark):
    """Return chains of fingerprints a few bits apart, plus one dense cluster, as a list and a DataFrame."""
    rng = random.Random(0)
    values = {0, 1, 2**63, 2**64 - 1} | {
        12_345 ^ (rng.getrandbits(8) << 20) for _ in range(150)
    }
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    signed = [value - 2**64 * (value >> 63) for value in sorted(values)]
    return signed, make_df(spark, "fingerprint BIGINT", zip(signed))


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_brute_force(spark, shingle_words):
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "ÉA b",
        "a\tb\x0cC d",
        "a\xa0b\x1cc d e",
        "x y z " * 30_000 + "q",
        prose(0),
    ]
    result_df = with_fingerprints(
        make_documents_df(spark, texts), "text", SimHashConfig(shingle_words)
    )
    unsigned = [
        value % 2**64
        for _, value in sorted(collect_rows(result_df, "doc_id", "fingerprint"))
    ]
    assert unsigned == [brute_force.fingerprint(text, shingle_words) for text in texts]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(tile_rows=5, lane_rows=40),
        SimHashConfig(radius=4, lane_rows=40),
    ],
)
def test_spanning_edges_give_same_components_as_all_pairs(spark, settings):
    values, fingerprints_df = make_chained_fingerprints(spark)
    component_by_node = collect_by_key(
        connected_components(spanning_edges(fingerprints_df, settings)),
        "node",
        "component",
    )
    labels = [component_by_node.get(value, value) for value in values]
    groups = [
        {i for i, other in enumerate(labels) if other == label} for label in labels
    ]
    assert groups == brute_force.components(values, settings.radius)


def test_tile_pairs_have_bounded_size_and_popcounts_within_radius(spark):
    _, fingerprints_df = make_chained_fingerprints(spark)
    for tile_pair in collect_rows(
        candidate_tile_pairs(fingerprints_df, SimHashConfig(tile_rows=8))
    ):
        (low_popcount,), (high_popcount,) = (
            {(value % 2**64).bit_count() for value in tile} for tile in tile_pair
        )
        assert 0 <= high_popcount - low_popcount <= 2 and max(map(len, tile_pair)) <= 8


@pytest.mark.parametrize("session", ["spark", "skewed_spark"])
def test_keeps_one_row_per_near_duplicate_group(request, session):
    long_text, other_text = prose(1, 20_000), prose(2)
    rows = [(i, prose(0)) for i in range(100, 200)] + [
        (7, long_text),
        (5, long_text.upper() + " end"),
        (5, prose(3)),
    ]
    rows += [
        (8, other_text),
        (8, other_text),
        (None, other_text),
        (None, prose(4)),
        (None, prose(4)),
        (10, ""),
        (9, None),
    ]
    docs_df = make_df(
        request.getfixturevalue(session), "doc_id BIGINT, text STRING", rows
    ).selectExpr("*", "1 fingerprint")
    actual = collect_rows(drop_near_duplicates(docs_df))
    expected = [
        rows[0],
        rows[101],
        rows[102],
        (8, other_text),
        (None, prose(4)),
        (9, None),
    ]
    assert sorted(actual, key=str) == sorted([(*row, 1) for row in expected], key=str)
