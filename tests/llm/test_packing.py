from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.packing import (
    PackingLayout,
    best_fit_decreasing,
    read_packed,
    unpack,
    write_packed,
)
from tests.builders import make_df, collect_rows

ENCODED_SCHEMA = "doc_id BIGINT, token_ids ARRAY<INT>"


def packed(spark, tmp_path, rows, layout, **options):
    write_packed(
        make_df(spark, ENCODED_SCHEMA, rows).coalesce(1),
        layout,
        str(tmp_path / "packed"),
        **options,
    )
    sequences_df, stored_layout = read_packed(spark, str(tmp_path / "packed"))
    assert stored_layout == layout
    return sequences_df


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    bin_ids, starts = best_fit_decreasing(np.array(sizes, int), capacity)
    bin_loads = Counter()
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + sizes[i] <= capacity),
            default=0,
        )
        assert starts[i] == bin_loads[bin_ids[i]] == best_fit_load
        bin_loads[bin_ids[i]] += sizes[i]


def test_packing_produces_expected_tokens_positions_and_boundaries(spark, tmp_path):
    layout = PackingLayout(length=6, vocabulary_size=100, end_id=99)
    table = packed(
        spark,
        tmp_path,
        [(1, [11, 12]), (2, list(range(21, 30))), (3, [31]), (4, None)],
        layout,
    ).toArrow()
    assert layout.matrix(table["input_ids"].combine_chunks()).tolist() == [
        [21, 22, 23, 24, 25, 26],
        [27, 28, 29, 99, 31, 99],
        [11, 12, 99, 99, 99, 99],
    ]
    assert layout.matrix(table["position_ids"].combine_chunks()).tolist() == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, 0, 0],
    ]
    assert collect_rows(table, "cu_seqlens", "doc_ids", "doc_offsets") == [
        ([0, 6], [2], [0]),
        ([0, 4, 6], [2, 3], [6, 0]),
        ([0, 3, 4], [1, 4], [0, 0]),
    ]


@pytest.mark.parametrize("vocabulary_size", [2**16, 2**16 + 1])
def test_packing_is_dense_and_lossless(spark, tmp_path, vocabulary_size):
    rng = np.random.default_rng(0)
    layout = PackingLayout(64, vocabulary_size, vocabulary_size - 1)
    lengths = [0, 63, 64, 128, 9_000, *rng.integers(100, size=400)]
    rows = [
        (i % 300, tuple(rng.integers(vocabulary_size, size=n).tolist()))
        for i, n in enumerate(lengths)
    ]
    rows += [rows[3], (None, (layout.end_id, layout.end_id))]
    sequences_df = packed(spark, tmp_path, rows, layout, pool_tokens=8_000)
    assert Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in collect_rows(unpack(sequences_df, layout))
    ) == Counter(rows)
    sequence_ids = collect_rows(sequences_df, "sequence_id")
    assert (
        len(set(sequence_ids))
        == len(sequence_ids)
        < 1.05 * sum(len(ids) + 1 for _, ids in rows) / layout.length
    )


def test_out_of_range_token_id_raises_and_leaves_no_readable_output(spark, tmp_path):
    with pytest.raises(Exception, match="token ids must be from 0 to 9"):
        packed(spark, tmp_path, [(1, [10])], PackingLayout(4, 10, 0))
    with pytest.raises(FileNotFoundError):
        read_packed(spark, str(tmp_path / "packed"))
