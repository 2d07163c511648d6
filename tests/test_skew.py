"""Running aggregates, joins and medians return the same results with and without hot key splitting."""

import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from shoptrail.operators import skew
from tests.builders import collect_by_key, make_df
from tests.compare import assert_same_rows

SCHEMA = "id BIGINT, key STRING, at BIGINT, value BIGINT"


@pytest.fixture(params=["spark", "skewed_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_skewed_rows(count, seed=0):
    """Generate rows where about 33% share a hot key and 20% have a null key, with long runs of null values."""
    rng = Random(seed)
    keys = rng.choices(
        ["hot", None, *map(str, range(47))], [33, 20, *[1] * 47], k=count
    )
    return [
        (
            row_id,
            key,
            rng.randrange(40),
            rng.randrange(-5, 50) if rng.random() < 0.08 else None,
        )
        for row_id, key in enumerate(keys)
    ]


def test_only_hot_keys_are_split_in_proportion_to_row_count(skewed_spark):
    df = skewed_spark.range(6000).selectExpr(
        "CASE WHEN id < 2400 THEN -1 WHEN id > 3600 THEN id END AS key"
    )
    hot_keys = skew.HotKeys.of(df, ["key"])
    split_counts = collect_by_key(
        hot_keys.marked(df.distinct()).filter("_pieces IS NOT NULL"), "key", "_pieces"
    )
    assert split_counts == pytest.approx({-1: 100, None: 50}, rel=0.1)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates(session, descending):
    rows = generate_skewed_rows(900)
    expected = {}
    state_by_key = defaultdict(lambda: (0, None))
    for row_id, key, _, value in sorted(
        rows, key=lambda row: (row[2], row[0]), reverse=descending
    ):
        expected[row_id] = state_by_key[key]
        if value is not None:
            state_by_key[key] = (state_by_key[key][0] + value, value)
    result_df = skew.add_running_aggregates(
        make_df(session, SCHEMA, rows),
        ["key"],
        ["at", "id"],
        sums={"total": col("value")},
        latest={"previous": col("value")},
        descending=descending,
    )
    assert collect_by_key(result_df, "id", "total", "previous") == expected


def test_running_aggregates_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(skew.MAX_ROWS_PER_TASK_KEY, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(6000).selectExpr("'hot' AS key", "0 AS at")
    result_df = skew.add_running_aggregates(
        df, ["key"], ["at"], sums={"before": lit(1)}
    )
    partition_ids = collect_by_key(
        result_df.withColumn("task", spark_partition_id()), "before", "task"
    )
    assert max(Counter(partition_ids.values()).values()) < 6000 / 3


def test_duplicate_rows_are_numbered_without_gaps(session):
    duplicates_df = make_df(session, SCHEMA, [(1, "hot", 1, 1)] * 200)
    numbered_df = skew.add_running_aggregates(
        duplicates_df, ["key"], ["at"], sums={"before": lit(1)}
    )
    assert sorted(collect_by_key(numbered_df, "before", "id")) == list(range(200))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_spark, how):
    df = make_df(skewed_spark, SCHEMA, generate_skewed_rows(600))
    lookup_df = make_df(
        skewed_spark,
        "key STRING, label STRING",
        [("hot", "a"), ("hot", "b"), ("3", "c"), (None, "d")],
    )
    assert_same_rows(
        skew.salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("copies", "fits"), [(2, True), (20, False)])
def test_lookup_is_broadcast_only_within_size_limit(skewed_spark, copies, fits):
    df = make_df(skewed_spark, SCHEMA, generate_skewed_rows(300))
    lookup_df = make_df(skewed_spark, "key STRING", [("hot",)] * copies)
    assert skew.fits_broadcast(lookup_df) == fits
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"]), df.join(lookup_df, "key")
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        skew.salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(skewed_spark, forward, inclusive):
    left_rows = [*generate_skewed_rows(300), (-1, "hot", None, None)]
    right_rows = generate_skewed_rows(150, seed=1)

    def find_nearest_id(key, at):
        if key is None or at is None:
            return None
        candidates = [
            (time, row_id)
            for row_id, right_key, time, _ in right_rows
            if right_key == key
        ]
        eligible = [
            (time, row_id)
            for time, row_id in candidates
            if (inclusive if time == at else (time > at) == forward)
        ]
        return (min if forward else max)(eligible)[1] if eligible else None

    right_df = make_df(skewed_spark, SCHEMA, right_rows).selectExpr(
        "key", "at AS time", "id AS number"
    )
    left_df = make_df(skewed_spark, SCHEMA, left_rows)
    joined_df = skew.as_of_join(
        left_df, right_df, "key", "at", "time", forward=forward, inclusive=inclusive
    )
    actual = collect_by_key(joined_df.select("id", "match.number"), "id", "number")
    assert actual == {
        row_id: find_nearest_id(key, at) for row_id, key, at, _ in left_rows
    }


def test_lower_median_of_weighted_values(session):
    rows = generate_skewed_rows(600)
    values_by_key = defaultdict(list)
    for row_id, key, at, _ in rows:
        values_by_key[key] += [at] * (1 + row_id % 3)
    weighted_df = make_df(
        session, SCHEMA, [*rows, (0, "no values", None, None)]
    ).withColumn("copies", expr("1 + id % 3"))
    medians = collect_by_key(
        skew.lower_median(weighted_df, ["key"], "at", "copies"), "key", "at"
    )
    assert medians == {
        key: statistics.median_low(values) for key, values in values_by_key.items()
    }
