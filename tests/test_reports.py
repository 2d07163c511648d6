"""Test reports on small sets of events against hand-calculated expected values."""

from datetime import date

import pytest

from shoptrail import DateWindow
from shoptrail.operators import (
    attribution,
    audience,
    dashboard,
    funnels,
    identity,
    monitoring,
    performance,
    products,
    profiling,
    revenue,
)
from tests.builders import (
    DAY,
    HOUR,
    collect_by_key,
    with_delivery_time,
    event,
    make_df,
    timestamp_at,
    item,
    param,
    purchase,
    collect_rows,
    make_shop_tables,
)

WEEK = 7 * DAY
MONDAY, TUESDAY, NEXT_MONDAY, THIRD_MONDAY = (
    date(2020, 11, day) for day in (2, 3, 9, 16)
)

MAILED = {"traffic_source": {"medium": "email"}}
SEARCHED = {"traffic_source": {"medium": "organic"}}
PHONE = {"device": {"category": "mobile"}}
DESKTOP = {"device": {"category": "desktop"}}


def make_filters_df(spark, *filters):
    return make_df(
        spark,
        "dashboard_filters",
        [{"filter_id": index, **fields} for index, fields in enumerate(filters)],
    )


def test_event_taxonomy_is_case_sensitive_and_sorted_by_frequency(spark):
    events = (
        [event("b", user=user) for user in ("u1", "u1", "", None)]
        + [event("c", user=None)] * 2
        + [event("B")]
    )
    taxonomy_df = profiling.profile_event_taxonomy(
        make_shop_tables(spark, *events, event("a", -9 * DAY)).stg_events
    )
    assert collect_rows(taxonomy_df) == [("b", 4, 2), ("c", 2, 0), ("B", 1, 1)]


def test_parameter_profile_counts_all_elements_and_is_sorted_by_frequency(spark):
    events = (
        event(
            "a", event_params=[param("z", 1), param("z", None), param(None, 1), None]
        ),
        event("b", event_params=[param("z", "x"), param("Z", 1)]),
        event("c", event_params=None),
    )
    profile_df = profiling.profile_parameters(
        make_shop_tables(spark, *events).source_events
    )
    assert collect_rows(profile_df) == [("z", 3, 2), (None, 2, 1), ("Z", 1, 1)]


def test_completeness_treats_empty_user_id_as_present_and_empty_dimension_as_missing(
    spark,
):
    events = (
        event(
            user="",
            traffic_source={"source": " ", "medium": ""},
            geo={"country": "(not set)"},
            **PHONE,
        ),
        event(user=None, geo={"country": "Peru"}, **PHONE),
        event(params={"ga_session_id": "1"}, **PHONE),
    )
    assert collect_rows(
        profiling.profile_completeness(make_shop_tables(spark, *events).stg_events)
    ) == [(3, 1, 1, 2, 3, 0, 1)]


def test_daily_funnel_is_grouped_and_sorted_by_event_date(spark):
    events = [
        event("Purchase", WEEK),
        event("purchase", event_date="20201103", user=None),
        *[event("view_item")] * 2,
    ]
    daily_df = profiling.profile_daily_funnel(
        make_shop_tables(spark, *events).stg_events
    )
    assert collect_rows(daily_df) == [
        (MONDAY, 2, 0, 0, 0),
        (TUESDAY, 0, 0, 0, 1),
        (NEXT_MONDAY, 0, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def visits(spark):
    """Return tables with two sessions ($10 revenue) in week 1, none in week 2, and four ($60) in week 3."""
    return make_shop_tables(
        spark,
        purchase("T1", 10.0, **MAILED, **PHONE),
        event("add_to_cart", DAY, user="u2", **SEARCHED, **DESKTOP),
        purchase("T2", 20.0, 2 * WEEK, session=2, **MAILED, **PHONE),
        event("view_item", 2 * WEEK, session=3, **MAILED, **PHONE),
        purchase(
            "T3", 40.0, 2 * WEEK + DAY, user="u2", session=2, **SEARCHED, **DESKTOP
        ),
        event("view_item", 2 * WEEK + DAY, user="u3", **MAILED, **PHONE),
    ).keep_shared()


def test_breakdown_reports_are_sorted_descending(visits):
    assert collect_rows(visits.channel_performance, "acquisition_channel") == [
        "Organic Search",
        "Email",
    ]
    assert collect_rows(visits.device_performance, "device_category", "sessions") == [
        ("mobile", 4),
        ("desktop", 2),
    ]
    assert collect_rows(visits.customer_segments, "observed_revenue_usd") == [
        40.0,
        30.0,
    ]


def test_filtered_kpis_use_exact_matching_and_count_distinct_users(spark, visits):
    filters = (
        {"devices": []},
        {"channels": ["Email", "Email", None], "devices": ["mobile", "desktop"]},
        {"start_date": TUESDAY, "end_date": TUESDAY},
        {"channels": ["email"]},
        {"start_date": TUESDAY, "end_date": MONDAY},
    )
    empty_kpis = (0, 0, 0, 0.0, None, None, None, None, None)
    expected = [
        (6, 3, 3, 70.0, 0.5, 0.5, 1.0, None, 70 / 3),
        (4, 2, 2, 30.0, 0.5, 0.0, None, None, 15.0),
        (1, 1, 0, 0.0, 0.0, None, 1.0, None, None),
        empty_kpis,
        empty_kpis,
    ]
    # Use more filters than fit in a single bitmask word.
    kpis_df = dashboard.filtered_kpis(
        visits.fct_sessions, make_filters_df(spark, *filters * 14)
    )
    assert [row[1:] for row in sorted(collect_rows(kpis_df))] == expected * 14


def test_filtered_kpi_cards_compare_last_two_matching_weeks(spark, visits):
    filters_df = make_filters_df(
        spark, {"end_date": THIRD_MONDAY}, {"end_date": TUESDAY}, {"devices": ["tv"]}
    )
    cards = {
        row[:2]: row[2:]
        for row in collect_rows(
            dashboard.filtered_kpi_cards(visits.fct_sessions, filters_df)
        )
    }
    assert len(cards) == 15
    assert cards[0, "revenue_usd"] == (30, THIRD_MONDAY, MONDAY, 20, 10, 1)
    assert cards[1, "session_conversion_rate"] == (0.5, MONDAY, None, 0.5, None, None)
    assert cards[2, "sessions"] == (0, None, None, None, None, None)


def test_weekly_changes_skip_weeks_without_sessions(visits):
    changes = sorted(
        collect_rows(dashboard.kpi_weekly_change(visits.mart_weekly_executive))
    )
    assert changes == [
        (MONDAY, None, None, None, None, None),
        (THIRD_MONDAY, 5.0, 1.0, 0.0, 2.0, 1.0),
    ]


def test_segment_shares_are_computed_within_each_breakdown(visits):
    shares_df = dashboard.segment_shares(
        visits.fct_sessions, visits.mart_customer_summary
    )
    assert collect_by_key(
        shares_df, "segment", "member_share", "transaction_share", "revenue_share"
    ) == {
        "Unknown Session": (1, 1, 1),
        **dict.fromkeys(["Email", "mobile"], (4 / 6, 2 / 3, 3 / 7)),
        **dict.fromkeys(["Organic Search", "desktop"], (2 / 6, 1 / 3, 4 / 7)),
        "Repeat Purchaser (2-3)": (1 / 2, 2 / 3, 3 / 7),
        "One-time Purchaser": (1 / 2, 1 / 3, 4 / 7),
    }


def test_kpi_cube_counts_distinct_users_at_each_grouping_level(visits):
    cells = {
        row[:5]: row[5:]
        for row in collect_rows(dashboard.kpi_cube(visits.fct_sessions))
    }
    assert len(cells) == 3 * 7 * 4
    assert cells[None, None, None, None, None] == (6, 3, 3, 3, 70, 0.5, 70 / 3)
    assert cells[THIRD_MONDAY, None, None, None, None] == (4, 3, 2, 2, 60, 0.5, 30)
    assert cells[MONDAY, None, "desktop", "(not set)", None] == (1, 1, 0, 0, 0, 0, None)


def test_traffic_up_conversion_down_requires_consecutive_weeks(spark):
    def make_week_events(week, session_count, **source_fields):
        fields = {"at": week * WEEK, "session": week, **source_fields}
        buyer, *non_buyers = (f"{source_fields}{user}" for user in range(session_count))
        return purchase(f"T{week}", user=buyer, **fields), *(
            event(user=user, **fields) for user in non_buyers
        )

    events = (
        *make_week_events(0, 1, **MAILED),
        *make_week_events(1, 2, **MAILED),
        *make_week_events(2, 2, **MAILED),
        *make_week_events(0, 1),
        *make_week_events(2, 4),
    )
    flagged_df = performance.traffic_up_conversion_down(
        make_shop_tables(spark, *events).slim_sessions
    )
    assert collect_rows(flagged_df) == [
        (NEXT_MONDAY, "Email", "(not set)", 2, 1, 0.5, 1.0)
    ]


def test_funnel_by_segment_picks_earliest_weakest_step_on_tie_and_uses_lower_median(
    spark,
):
    def make_path(session, stage_count, seconds_to_purchase=0.0, **fields):
        names = (stage.event_name for stage in funnels.PURCHASE_FUNNEL[:stage_count])
        return [
            event(
                name,
                seconds_to_purchase * (name == "purchase"),
                session=session,
                **fields,
            )
            for name in names
        ]

    events = (
        *make_path(1, 4, 1.5),
        *make_path(2, 4, 9),
        *make_path(3, 3),
        *make_path(4, 3),
        *make_path(9, 1, **MAILED),
    )
    tables = make_shop_tables(
        spark,
        *events,
        *(event("view_item", session=session) for session in range(5, 9)),
    )
    segments_df = funnels.funnel_by_segment(
        funnels.funnel_paths(tables.stg_events), tables.slim_sessions
    )
    assert sorted(collect_rows(segments_df)) == [
        ("Email", "(not set)", 1, 0, 0, 0, "Add to Cart", 1.0, None),
        ("Other", "(not set)", 8, 4, 4, 2, "Add to Cart", 0.5, 1.5),
    ]


def test_category_performance_counts_distinct_sessions_at_each_level(spark):
    cap = item(
        "A",
        item_category="Wear",
        item_category2="Caps",
        quantity=2,
        item_revenue_in_usd=8.0,
    )
    sock = item("B", item_category="Wear", item_category2="")
    tables = make_shop_tables(
        spark,
        event("view_item", items=[cap, sock]),
        *[purchase("T1", items=[cap, sock])] * 2,
    )
    assert {
        row[:2]: row[2:]
        for row in collect_rows(products.category_performance(tables.governed_items))
    } == {
        ("Wear", "Caps"): (1, 0, 1, 1, 2, 8.0),
        ("Wear", "(not set)"): (1, 0, 1, 1, 1, 0.0),
        ("Wear", None): (1, 0, 1, 1, 3, 8.0),
        (None, None): (1, 0, 1, 1, 3, 8.0),
    }


def test_purchase_lines_match_views_on_valid_item_id_and_name(spark):
    view_event = event(
        "view_item",
        user="u2",
        items=[item("A", " Red\tcap"), item("", "Red cap"), item("B", "Sock")],
    )
    purchase_event = purchase(
        "T1",
        items=[item(item_id, "Red cap") for item_id in ("A", "A", "B", "")]
        + [item("C", " ")],
    )
    continuity_df = products.item_identifier_continuity(
        make_shop_tables(spark, view_event, purchase_event).governed_items
    )
    assert sorted(collect_rows(continuity_df)) == [
        ("Red cap", 1, 2, 1, 4, 2, 0.5),
        ("Sock", 1, 0, 0, 0, 0, None),
    ]


def test_product_is_assigned_to_first_matching_audience(spark):
    def make_item_event(name, at, *item_names, **fields):
        return event(name, at, items=list(map(item, item_names)), **fields)

    events = (
        make_item_event("view_item", 0, "b", "a", "removed", "(not set)"),
        make_item_event(
            "add_to_cart", 1, "removed", "bought", "only carted and removed"
        ),
        make_item_event("remove_from_cart", 1, "removed", "only carted and removed"),
        purchase("T1", at=2, items=[item("bought"), item("carted again")]),
        make_item_event("add_to_cart", 3, " carted  again", session=None),
        make_item_event("view_item", 4, "z", "bought"),
        make_item_event("view_item", 4, "z", user=None),
    )
    audiences_df = audience.remarketing_audiences(
        make_shop_tables(spark, *events).governed_items
    )
    assert collect_by_key(
        audiences_df, "item_name", "audience", "last_ts", "recency_rank"
    ) == {
        "carted again": ("saved_cart", timestamp_at(3), 1),
        "bought": ("buy_again", timestamp_at(2), 1),
        "z": ("recently_viewed", timestamp_at(4), 1),
        **{
            name: ("recently_viewed", timestamp_at(0), rank)
            for rank, name in enumerate(["a", "b", "removed"], 2)
        },
    }


def test_identity_stitching_merges_one_time_purchasers_into_repeat_purchaser(spark):
    tables = make_shop_tables(
        spark,
        purchase("T1", 5.0),
        purchase("T2", None, user="u2"),
        purchase("T3", 7.0, user="9"),
    )
    sign_ins_df = make_df(
        spark, "sign_ins", [(i, f"u{i}", 9, True, timestamp_at(0)) for i in (1, 2, 3)]
    )
    segments_df = identity.stitched_customer_segments(
        tables.governed_orders, identity.stitch_identities(sign_ins_df)
    )
    assert sorted(collect_rows(segments_df)) == [
        ("One-time Purchaser", 1, 1, 0, 1, 7.0),
        ("Repeat Purchaser (2-3)", 1, 2, 1, 2, 5.0),
    ]


def test_landing_page_is_selected_by_full_url_before_stripping_query_and_fragment(
    spark,
):
    page_views = [
        (1, 0, None),
        (1, 1, "/a?z"),
        (1, 1, "/a/#b"),
        (1, 2, "/"),
        (2, 0, "?q"),
        (3, 0, None),
    ]
    events = (
        event(at=at, session=session, params={"page_location": url})
        for session, at, url in page_views
    )
    tables = make_shop_tables(spark, *events, purchase("T1", 9.0))
    pages_df = attribution.landing_page_performance(
        tables.stg_events, tables.governed_orders
    )
    assert collect_by_key(pages_df, "landing_page", "sessions", "revenue_usd") == {
        "/a/": (1, 9.0),
        "(not set)": (2, 0.0),
    }


def test_order_item_reconciliation_assigns_first_matching_outcome(spark):
    line_items = [item(item_revenue_in_usd=10.0)]
    tables = make_shop_tables(
        spark,
        purchase("no_order", session=None, items=line_items),
        purchase("no_lines"),
        purchase("revenue_differs", 10.02, quantity=5, items=line_items),
        purchase("quantity_differs", 10.0, quantity=None, items=line_items),
        *[purchase("matched", 10.005, quantity=1, items=line_items)] * 2,
    )
    reconciled_df = revenue.order_item_reconciliation(
        tables.governed_orders, products.purchase_lines(tables.stg_item_events)
    )
    outcomes = collect_by_key(reconciled_df, "order_key", "outcome")
    assert len(outcomes) == 5 and all(
        key == f"u1|tx|{outcome}" for key, outcome in outcomes.items()
    )


def test_refund_coverage_groups_refunds_by_mismatch_reason(spark):
    def refund(transaction_id, amount, **fields):
        return event(
            "refund",
            DAY,
            ecommerce={"transaction_id": transaction_id, "refund_value_in_usd": amount},
            **fields,
        )

    refunds = (
        refund("T1", 10.0),
        refund("T1", 10.0),
        refund("T2", 6.0),
        refund("T2", 5.0),
        refund("T9", 3.0),
    )
    tables = make_shop_tables(
        spark,
        purchase("T1"),
        purchase("T2"),
        *refunds,
        refund("", 2.0),
        refund("T1", 1.0, user=None),
    )
    coverage_df = revenue.refund_coverage(tables.governed_orders, tables.refunds)
    assert sorted(collect_rows(coverage_df)) == [
        ("exceeds_order", 2, 11.0),
        ("matched", 1, 10.0),
        ("no_transaction_id", 1, 2.0),
        ("no_user", 1, 1.0),
        ("unknown_order", 1, 3.0),
    ]


def test_ledger_backfills_only_missing_revenue_and_attributes_it_to_session_week(spark):
    tables = make_shop_tables(
        spark,
        purchase("T1", 10.0),
        purchase("T2", 0.0, WEEK),
        purchase("T3", None, WEEK, session=2),
    )
    ledger = [
        ("T1", "paid", 99.0),
        ("T2", "paid", 30.0),
        ("T2", "refunded", 20.0),
        ("T3", "cancelled", 50.0),
    ]
    schema = "user_pseudo_id STRING, transaction_id STRING, order_status STRING, ledger_amount_usd DOUBLE"
    ledger = make_df(spark, schema, [("u1", *entry) for entry in ledger])
    repairs_df = revenue.revenue_repairs(
        tables.governed_orders, tables.slim_sessions, ledger
    )
    assert sorted(
        collect_rows(
            revenue.restate_weekly_revenue(tables.mart_weekly_executive, repairs_df)
        )
    ) == [
        (MONDAY, 10.0, None, 1, 1, 30.0, 40.0, None),
        (NEXT_MONDAY, 0.0, -1.0, 1, 0, 0.0, 0.0, -1.0),
    ]


def test_outage_is_flagged_strictly_below_25_percent_of_trailing_baseline(spark):
    raw_df = make_df(
        spark, "web_events", [event("view_item")] * 4 + [event("view_item", DAY)]
    )
    daily_df = monitoring.tracking_outage_days(
        raw_df, DateWindow.parse("2020-11-02", "2020-11-04")
    )
    view_rows = sorted(collect_rows(daily_df.filter("event_name = 'view_item'")))
    assert [row[2:] for row in view_rows] == [
        (4, None, False),
        (1, 4.0, False),
        (0, 2.5, True),
    ]


def test_freshness_flags_days_with_over_1_percent_of_events_over_72_hours_late(spark):
    raw_df = make_df(
        spark, "web_events", [event()] * 98 + [event(event_date="20201131")]
    )
    late_events = [
        with_delivery_time(event(), 72 * HOUR),
        with_delivery_time(event(), 73 * HOUR),
        with_delivery_time(event(at=DAY), 5 * DAY),
    ]
    assert sorted(
        collect_rows(
            monitoring.delivery_freshness(
                raw_df, make_df(spark, "late_events", late_events)
            )
        )
    ) == [
        (MONDAY, 98, 2, 0.02, 1, 73.0, timestamp_at(73 * HOUR), False),
        (TUESDAY, 0, 1, 1.0, 1, 96.0, timestamp_at(5 * DAY), True),
    ]
