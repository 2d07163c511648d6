from itertools import compress, product
from random import Random

import pytest

from shoptrail.operators import carts, funnels
from shoptrail.operators.funnels import PURCHASE_FUNNEL, FunnelStage
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    collect_by_key,
    event,
    make_df,
    timestamp_at,
    purchase,
    collect_rows,
    make_shop_tables,
)

STAGE_EVENT_NAMES = [stage.event_name for stage in PURCHASE_FUNNEL]


def brute_force_path(events, stages):
    path, reached_at = [], float("-inf")
    for stage in stages:
        candidate_times = [
            at
            for name, at in events
            if name == stage.event_name and reached_at is not None and at >= reached_at
        ]
        reached_at = min(candidate_times, default=None)
        path.append(None if reached_at is None else timestamp_at(reached_at))
    return tuple(path)


def make_staged_events_df(spark, sessions):
    rows = [
        ("u", str(key), name, timestamp_at(at))
        for key, events in enumerate(sessions)
        for name, at in events
    ]
    return make_df(
        spark,
        "user_pseudo_id STRING, session_key STRING, event_name STRING, event_ts TIMESTAMP",
        rows,
    )


def assert_paths(spark, sessions, stages=PURCHASE_FUNNEL):
    expected = {
        str(key): brute_force_path(events, stages)
        for key, events in enumerate(sessions)
    }
    paths_df = funnels.funnel_paths(make_staged_events_df(spark, sessions), stages)
    actual = collect_by_key(
        paths_df, "session_key", *(stage.time_column for stage in stages)
    )
    assert actual == {key: path for key, path in expected.items() if path[0]}


def test_paths_match_brute_force_for_all_stage_and_timestamp_combinations(spark):
    events = list(product(STAGE_EVENT_NAMES, (0, 1, DAY)))
    assert_paths(
        spark,
        [
            list(compress(events, mask))
            for mask in product((False, True), repeat=len(events))
        ],
    )


@pytest.mark.parametrize(
    "names",
    [
        STAGE_EVENT_NAMES,
        [*STAGE_EVENT_NAMES, *reversed(STAGE_EVENT_NAMES), *STAGE_EVENT_NAMES],
    ],
    ids=["standard", "repeating"],
)
def test_paths_match_brute_force_for_dense_sessions(spark, names):
    rng = Random(1)

    def make_dense_session():
        weights = [rng.choice((1, 50)) for _ in STAGE_EVENT_NAMES]
        duration = rng.choice((5, 3 * MINUTE, HOUR, 3 * DAY))
        return [
            (name, rng.randrange(duration))
            for name in rng.choices(STAGE_EVENT_NAMES, weights, k=150)
        ]

    stages = [
        FunnelStage(name, name, f"step{index}") for index, name in enumerate(names)
    ]
    assert_paths(spark, [make_dense_session() for _ in range(100)], stages)


def test_stage_marker_count_is_bounded_for_high_volume_minute(spark):
    bot_events = [(STAGE_EVENT_NAMES[i % 4], i / 1000) for i in range(30_000)]
    markers_df = funnels.collect_stage_markers(
        funnels.stage_events(
            make_staged_events_df(spark, [bot_events]), PURCHASE_FUNNEL
        ),
        ["session_key"],
    )
    (markers,) = collect_rows(markers_df, "marks")
    assert len(markers) <= 4 + 3 + 2 + 1


def test_single_event_can_match_multiple_custom_funnel_stages(spark):
    specs = [
        ("twice", ["a", "a", "b"]),
        ("back", ["b", "a"]),
        ("gap", ["a", None, "b"]),
        ("none", []),
        ("null", None),
    ]
    events_df = make_staged_events_df(
        spark, [[("a", 0), ("b", 1)], [("b", 5), ("a", 5)], [("a", 0)], [("A", 0)]]
    )
    assert sorted(
        collect_rows(
            funnels.custom_funnels(events_df, make_df(spark, "funnel_specs", specs))
        )
    ) == [
        ("back", 1, "b", 2, None, None),
        ("back", 2, "a", 1, 1, 0.5),
        ("gap", 1, "a", 3, None, None),
        ("gap", 2, None, 0, 3, 0.0),
        ("gap", 3, "b", 0, 0, None),
        ("twice", 1, "a", 3, None, None),
        ("twice", 2, "a", 3, 0, 1.0),
        ("twice", 3, "b", 2, 1, 2 / 3),
    ]


def test_multi_pass_custom_funnels_match_brute_force_for_dense_sessions(
    spark, monkeypatch
):
    monkeypatch.setattr(funnels, "FUNNELS_PER_PASS", 4)
    rng = Random(2)
    specs = {f"funnel {i}": rng.choices(STAGE_EVENT_NAMES, k=8) for i in range(6)}
    sessions = [
        [
            (name, rng.randrange(100) * unit)
            for name in rng.choices(
                STAGE_EVENT_NAMES, rng.sample((1, 2, 40, 40), 4), k=90
            )
        ]
        for unit in (0.001, 1, MINUTE) * 20
    ]
    expected = {}
    for name, steps in specs.items():
        paths = [
            brute_force_path(events, [FunnelStage(step, step, step) for step in steps])
            for events in sessions
        ]
        expected |= {
            (name, stage): sum(map(bool, times))
            for stage, times in enumerate(zip(*paths), 1)
        }
    counts_df = funnels.custom_funnels(
        make_staged_events_df(spark, sessions),
        make_df(spark, "funnel_specs", specs.items()),
    )
    assert {row[:2]: row[3] for row in collect_rows(counts_df)} == expected


def test_ordered_funnel_reports_drop_off_per_stage(spark):
    sessions = [
        [("add_to_cart", 0), ("view_item", 1), ("add_to_cart", 2)],
        [("view_item", 0), ("begin_checkout", 1), ("purchase", 2)],
        [("add_to_cart", 0), ("view_item", 1)],
        [("view_item", 0)],
        [("purchase", 0)],
    ]
    assert collect_rows(
        funnels.ordered_funnel(make_staged_events_df(spark, sessions))
    ) == [
        (1, "Product View", 4, None, None, None),
        (2, "Add to Cart", 1, 3, 0.25, 0.75),
        (3, "Begin Checkout", 0, 1, 0.0, 1.0),
        (4, "Purchase", 0, 0, None, None),
    ]


def test_cross_session_funnel_can_reach_more_stages_than_any_single_session(spark):
    events = (
        event(name, at, session=session)
        for at, (name, session) in enumerate(zip(STAGE_EVENT_NAMES, (1, 1, None, 2)))
    )
    funnel_df = funnels.cross_session_funnel(
        make_shop_tables(spark, *events).stg_events
    )
    assert collect_rows(funnel_df, "stages_reached", "best_session_stages") == [(4, 2)]


def test_cart_recovery_requires_order_after_session_and_within_seven_days(spark):
    order_delays = {
        "same instant": 0,
        "last moment": 7 * DAY,
        "too late": 7 * DAY + 1e-6,
    }
    cart_events = [event("add_to_cart", user=user) for user in order_delays]
    tables = make_shop_tables(
        spark,
        *cart_events,
        *(
            purchase("T1", at=at, user=user, session=2)
            for user, at in order_delays.items()
        ),
    )
    recovery_df = carts.cart_recovery(tables.fct_sessions, tables.governed_orders)
    expected_hours = {"same instant": None, "last moment": 168.0, "too late": None}
    assert (
        collect_by_key(recovery_df, "user_pseudo_id", "hours_to_order")
        == expected_hours
    )
