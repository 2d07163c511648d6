from datetime import date

from shoptrail.operators import customers, dashboard, performance, products
from shoptrail.queries.inputs import shop
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    collect_by_key,
    event,
    make_df,
    item,
    purchase,
    collect_rows,
    make_shop_tables,
)
from tests.compare import assert_same_rows


def test_weekly_metrics_skip_weeks_without_sessions(spark):
    tables = make_shop_tables(
        spark, purchase("T1", 40.0), purchase("T2", 50.0, at=21 * DAY, session=2)
    )
    trend_cols = ("revenue_week_over_week_change", "revenue_four_week_moving_average")
    assert collect_by_key(tables.mart_weekly_executive, "week_start", *trend_cols) == {
        date(2020, 11, 2): (None, 40.0),
        date(2020, 11, 23): (0.25, 45.0),
    }


def test_weekly_trend_groups_revenue_by_session_date_and_orders_by_order_date(spark):
    monday = 13 * DAY + 12 * HOUR
    cross_midnight_events = event(at=monday - 10 * MINUTE, session=2), purchase(
        "T1", at=monday + 10 * MINUTE, session=2
    )
    tables = make_shop_tables(
        spark, event(), *cross_midnight_events, event(at=monday, session=3)
    )
    assert collect_by_key(
        tables.weekly_trend, "week_start", "revenue_usd", "governed_orders"
    ) == {
        date(2020, 11, 9): (10.0, None),
        date(2020, 11, 16): (0.0, 1),
    }


def test_daily_moving_average_uses_calendar_day_window(spark):
    revenue_by_day = {0: 10.0, 6: 20.0, 7: 60.0}
    purchases = (
        purchase(f"T{day}", revenue, at=day * DAY, session=day)
        for day, revenue in revenue_by_day.items()
    )
    trend_df = dashboard.daily_trend(
        make_shop_tables(spark, *purchases).mart_daily_performance
    )
    assert collect_rows(trend_df, "revenue_seven_day_average") == [10.0, 15.0, 40.0]


def test_null_revenue_lowers_overall_but_not_per_customer_average_order_value(spark):
    tables = make_shop_tables(spark, purchase("T1", 10.0), purchase("T2", None, at=1))
    summary_cols = (
        "is_repeat_purchaser",
        "days_to_second_observed_purchase",
        "average_order_value_usd",
    )
    assert collect_rows(tables.mart_customer_summary, *summary_cols) == [
        (True, 0, 10.0)
    ]
    assert collect_rows(tables.mart_executive_scorecard, "average_order_value_usd") == [
        5.0
    ]


def test_days_to_second_purchase_uses_lower_median(spark):
    gaps_df = make_df(
        spark,
        "days_to_second_observed_purchase BIGINT",
        [(10,), (1,), (3,), (2,), (None,)],
    )
    assert collect_rows(gaps_df.agg(customers.median_days_to_second_purchase())) == [2]


def test_cohorts_use_calendar_months(spark):
    november_purchases = purchase("T1", at=28 * DAY), purchase("T1", user="u2")
    tables = make_shop_tables(spark, *november_purchases, purchase("T2", at=29 * DAY))
    retention = collect_by_key(
        tables.mart_purchase_cohorts,
        "months_since_first_purchase",
        "observed_purchaser_retention_rate",
    )
    assert retention == {0: 1.0, 1: 0.5}


def test_censored_purchaser_does_not_lower_repeat_purchase_curve(spark):
    first_purchases = (
        purchase("T1"),
        purchase("T1", user="gone"),
        purchase("T1", at=89 * DAY, user="newcomer"),
    )
    tables = make_shop_tables(spark, *first_purchases, purchase("T2", at=10 * DAY))
    curve_df = customers.repeat_purchase_curve(
        tables.mart_customer_summary, date(2021, 1, 31)
    )
    assert collect_rows(curve_df) == [(1, 3, 0, 0.0), (10, 2, 1, 0.5), (90, 1, 0, 0.5)]


def test_alerts_only_on_statistically_significant_changes(spark):
    conversions_by_week = {
        date(2020, 11, 2): 10,
        date(2020, 11, 9): 40,
        date(2020, 11, 16): 35,
        date(2020, 11, 23): 9,
    }
    conversions_by_week |= {date(2020, 11, 30): 0, date(2020, 12, 14): 50}
    rows = [
        (day, "Email", int(i < count))
        for day, count in conversions_by_week.items()
        for i in range(100)
    ]
    sessions_df = make_df(
        spark, "session_date DATE, acquisition_channel STRING, has_purchase LONG", rows
    )
    assert collect_rows(
        performance.weekly_conversion_alerts(sessions_df), "verdict"
    ) == ["rose", "steady", "fell", "too_few"]


def test_monetary_scores_tie_when_revenue_rounds_to_same_cent(spark):
    revenue_by_user = {"a": 1.0, "b": 5.001, "c": 4.999, "d": 5.0, "e": 9.0}
    tables = make_shop_tables(
        spark,
        *(
            purchase("T1", revenue, user=user)
            for user, revenue in revenue_by_user.items()
        ),
    )
    scores_df = customers.rfm_scores(tables.mart_customer_summary, date(2021, 2, 1))
    assert collect_by_key(scores_df, "user_pseudo_id", "monetary_score") == {
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 2,
        "e": 5,
    }


def test_line_items_are_deduplicated_by_offset_not_product(spark):
    original = purchase("T1", items=[item("A", quantity=1), item("A", quantity=5)])
    duplicate = purchase(
        "T1", at=1, items=[item("B", quantity=2), item("A", quantity=1)]
    )
    line_items = collect_by_key(
        make_shop_tables(spark, duplicate, original).governed_items,
        "item_offset",
        "item_id",
        "quantity",
    )
    assert line_items == {0: ("A", 2), 1: ("A", 5)}


def test_null_key_purchases_are_deduplicated_but_repeated_views_are_kept(spark):
    null_key_purchases = (
        purchase(None, user=user, session=None, items=[item()]) for user in ("u1", "u2")
    )
    tables = make_shop_tables(
        spark, *null_key_purchases, *[event("view_item", items=[item()])] * 2
    )
    count_cols = (
        "product_view_events",
        "product_view_sessions",
        "purchase_item_events",
        "purchase_sessions",
    )
    assert collect_rows(tables.mart_product_performance, *count_cols) == [(2, 1, 1, 0)]


def test_top_products_normalizes_names_and_uses_latest_category(spark):
    names = (" A \t B", "A B\n", "\n", "Z", "C")
    purchase_event = purchase(
        "T1",
        items=[
            item(name=name, item_category="Old", item_revenue_in_usd=5.0)
            for name in names
        ],
    )
    view_event = event(
        "view_item", DAY, items=[item(name="A B", item_category=" New  Range")]
    )
    top_df = products.top_products(
        make_shop_tables(spark, purchase_event, view_event).mart_product_performance,
        n=2,
    )
    assert collect_rows(top_df, "item_name", "item_category", "item_revenue_usd") == [
        ("A B", "New Range", 10),
        ("C", "Old", 5),
    ]


def test_product_sales_match_product_mart(spark, messy_dir):
    tables = shop(spark, messy_dir)
    sales_df = products.product_sales(tables.stg_item_events)
    assert_same_rows(sales_df, tables.mart_product_performance.select(sales_df.columns))
