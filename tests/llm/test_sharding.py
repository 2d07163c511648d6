from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm import sharding
from tests.builders import make_df, collect_rows
from tests.llm import brute_force

ROW_SCHEMA = "doc_id BIGINT, key BIGINT, size BIGINT"


def run_assign_shards(spark, rows, num_shards):
    clashing_df = make_df(spark, ROW_SCHEMA, rows).withColumns(
        dict.fromkeys(["end", "row", "rows", "shard", "slice"], lit("x"))
    )
    return sharding.assign_shards(clashing_df, num_shards, col("key"), col("size"))


def collect_shard_sizes(sharded_df):
    return collect_rows(
        sharded_df.groupBy("shard").sum("size").orderBy("shard"), "sum(size)"
    )


@pytest.mark.parametrize(("shards", "cells"), [(1, 1_024), (7, 1_024), (7, 8)])
def test_contiguous_split_minimizes_max_shard_size(spark, monkeypatch, shards, cells):
    monkeypatch.setattr(sharding, "CELLS_PER_STRETCH", cells)
    rng = np.random.default_rng(shards)
    rows = [
        (i, int(rng.integers(300)), int(rng.lognormal(4, 1.5)) + 1) for i in range(600)
    ]
    assignments = sorted(
        collect_rows(
            run_assign_shards(spark, rows, shards),
            "key",
            "doc_id",
            "shard",
            "slot",
            "size",
        )
    )
    group_sizes, shard_sizes = Counter(), Counter()
    for key, _, shard, _, size in assignments:
        group_sizes[key] += size
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) == brute_force.min_max_shard_size(
        list(group_sizes.values()), shards
    )
    assert len({(key, shard) for key, _, shard, *_ in assignments}) == len(group_sizes)
    shard_slots = [
        (shard, [row[3] for row in group])
        for shard, group in groupby(assignments, lambda row: row[2])
    ]
    assert shard_slots == [
        (shard, list(range(len(slots)))) for shard, (_, slots) in enumerate(shard_slots)
    ]


def test_skewed_key_gets_own_shard_and_other_shards_are_balanced(spark):
    sharded_df = run_assign_shards(
        spark, [(i, i, 10) for i in range(60) if i != 20] + [(20, 20, 10)] * 300, 4
    )
    assert collect_shard_sizes(sharded_df) == [200, 3_000, 200, 190]
    assert sorted(collect_rows(sharded_df.filter("shard = 1"), "slot")) == list(
        range(300)
    )


def test_no_empty_shards_when_there_are_enough_keys(spark):
    assert sorted(
        collect_shard_sizes(run_assign_shards(spark, [(i, i, 5) for i in range(7)], 6))
    ) == [5, 5, 5, 5, 5, 10]


def test_null_keys_share_a_shard_and_shards_are_written_separately(spark, tmp_path):
    sharded_df = run_assign_shards(
        spark, [(2, None, 0), (1, None, None), (None, 5, -3)], 9
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(collect_rows(written_df, "shard", "slot", "doc_id")) == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 0, None),
    ]
