from datetime import date

import pytest

from shoptrail.operators import channels, sessions
from shoptrail.operators.channels import ChannelRule
from shoptrail.plans.tables import ShopTables
from shoptrail.queries.catalog import build_sql_statement
from shoptrail.queries.inputs import shop
from shoptrail.sources.inputs import read_input
from tests.builders import (
    DAY,
    HOUR,
    collect_by_key,
    event,
    make_df,
    timestamp_at,
    purchase,
    collect_rows,
    make_shop_tables,
)
from tests.compare import assert_same_rows, run_sql


def test_sessions_split_by_user_but_not_by_inactivity_or_midnight(spark):
    tables = make_shop_tables(
        spark, event(at=0), event(at=3 * DAY), event(at=3 * DAY, user="u2")
    )
    assert collect_by_key(
        tables.fct_sessions, "session_key", "session_date", "event_count"
    ) == {
        "u1.1": (date(2020, 11, 2), 2),
        "u2.1": (date(2020, 11, 5), 1),
    }


def test_first_touch_is_not_backfilled_from_later_events(spark):
    tables = make_shop_tables(
        spark,
        event(at=1, geo={"country": "North", "region": "Bay"}),
        event(at=0, geo={"region": "Hill"}),
    )
    assert collect_rows(tables.fct_sessions, "country", "region") == [
        ("(not set)", "Hill")
    ]


def test_first_touch_breaks_ties_by_lowest_bundle_sequence_id(spark):
    bundles = ((2, "Aland"), (1, "Zeeland"))
    tables = make_shop_tables(
        spark,
        *(
            event(event_bundle_sequence_id=n, geo={"country": name})
            for n, name in bundles
        ),
    )
    assert collect_rows(tables.fct_sessions, "country") == ["Zeeland"]


def test_slim_sessions_match_full_fact_table(spark, messy_dir):
    slim_df = shop(spark, messy_dir).slim_sessions
    assert "browser" not in slim_df.columns
    assert_same_rows(
        slim_df, shop(spark, messy_dir).fct_sessions.select(slim_df.columns)
    )


def test_classifies_user_type_by_session_number(spark):
    sessions_df = make_df(spark, "session_number BIGINT", [(1,), (2,), (0,), (None,)])
    expected = [
        "New Session",
        "Returning Session",
        "Unknown Session",
        "Unknown Session",
    ]
    assert (
        collect_rows(sessions.classify_user_type(sessions_df), "user_type") == expected
    )


def test_first_matching_channel_rule_takes_precedence(spark):
    expected = {
        ("(Direct)", "cpc"): "Direct",
        ("x", "(none)"): "Direct",
        ("x", "EMAIL_cpc"): "Email",
        ("x", "paid_search"): "Paid Search",
        ("x", "Organic"): "Organic Search",
        ("x", "organic "): "Other",
        ("x", "social_paid"): "Paid Social",
        ("x", "sms"): "Organic Social",
        ("x", "cpm"): "Display",
        ("x", "referral"): "Referral",
        ("x", "affiliates"): "Affiliates",
        (None, None): "Other",
    }
    traffic_sources_df = make_df(
        spark, "acquisition_source STRING, acquisition_medium STRING", expected
    )
    assert collect_rows(
        channels.classify_channel(traffic_sources_df), "acquisition_channel"
    ) == list(expected.values())


def test_supports_custom_channel_rules(spark):
    tables = make_shop_tables(spark, event(traffic_source={"name": "Winter sale"}))
    rules = [ChannelRule("Seasonal", "campaign", "prefix", ("WINTER",))]
    sessions_df = sessions.fct_sessions(
        tables.session_summaries, tables.governed_orders, rules
    )
    assert collect_rows(sessions_df, "acquisition_channel") == ["Seasonal"]


@pytest.mark.parametrize("data_dir", ["shop", "messy"], indirect=True)
def test_large_rule_table_yields_same_channels(spark, data_dir):
    first_touch_df = sessions.session_first_touch(shop(spark, data_dir).stg_events)
    unused_rules_df = make_df(
        spark,
        "channel_rules",
        [(-i, 0, "source", "contains", f"no {i}", "None") for i in range(1, 300)],
    )
    classified_df = channels.classify_channel_by_rules(
        first_touch_df,
        read_input(spark, data_dir, "channel_rules").union(unused_rules_df),
    )
    assert_same_rows(
        classified_df,
        run_sql(build_sql_statement("classify_channel_by_rules"), data_dir),
    )


def test_rules_match_characters_whose_case_mapping_varies_by_unicode_version(spark):
    first_touch_df = sessions.session_first_touch(
        make_shop_tables(spark, event(traffic_source={"source": "\u1c89É"})).stg_events
    )
    rules_df = make_df(
        spark, "channel_rules", [(1, 1, "source", "equals", "\u1c89é", "Rare")]
    )
    assert collect_rows(
        channels.classify_channel_by_rules(first_touch_df, rules_df), "channel"
    ) == ["Rare"]
    rules = [ChannelRule("Rare", "source", "equals", ("\u1c89é",))]
    assert collect_rows(
        channels.classify_channel(first_touch_df, rules), "acquisition_channel"
    ) == ["Rare"]


def test_order_deduplication_keeps_earliest_timestamp_and_max_amounts(spark):
    tables = make_shop_tables(
        spark,
        purchase("T1", 25.0, at=9, quantity=1),
        purchase("T1", 10.0, at=5, quantity=3),
    )
    assert collect_rows(
        tables.governed_orders, "order_ts", "order_revenue_usd", "item_quantity"
    ) == [(timestamp_at(5), 25.0, 3)]


def test_order_key_uses_transaction_id_with_session_fallback(spark):
    purchases_without_id = (
        purchase(transaction_id) for transaction_id in (None, "", "(not set)")
    )
    tables = make_shop_tables(
        spark,
        purchase("T1"),
        purchase("T1", user="u2"),
        purchase("T2", session=None),
        *purchases_without_id,
    )
    assert collect_by_key(tables.governed_orders, "order_key", "order_key_source") == {
        "u1|tx|T1": "customer_transaction_id",
        "u2|tx|T1": "customer_transaction_id",
        "u1.1|purchase-session-fallback": "purchase_session_fallback",
    }


def test_duplicate_order_is_attributed_to_first_session(spark):
    tables = make_shop_tables(
        spark, purchase("T1", 10.0, session=-1), purchase("T1", 30.0, at=DAY, session=2)
    )
    totals = collect_by_key(
        tables.fct_sessions,
        "session_key",
        "has_purchase",
        "transaction_count",
        "session_revenue_usd",
    )
    assert totals == {"u1.-1": (1, 1, 30.0), "u1.2": (1, 0, 0.0)}


def test_orders_are_numbered_by_timestamp_not_event_date(spark):
    misdated_purchase = purchase("T3", at=HOUR, event_date="20201101")
    tables = make_shop_tables(
        spark,
        purchase("T2"),
        purchase("T1"),
        misdated_purchase,
        purchase("T1", user="u2"),
    )
    assert collect_by_key(
        tables.fct_orders,
        "order_key",
        "order_number_observed",
        "days_since_previous_order",
    ) == {
        "u1|tx|T1": (1, None),
        "u1|tx|T2": (2, 0),
        "u1|tx|T3": (3, -1),
        "u2|tx|T1": (1, None),
    }


def test_orders_are_unaffected_by_duplicated_and_shuffled_events(spark, messy_dir):
    tables = shop(spark, messy_dir)
    assert_same_rows(
        ShopTables(tables.raw.union(tables.raw).repartition(5)).fct_orders,
        tables.fct_orders,
    )


def test_merged_batch_summaries_match_full_aggregation(spark, messy_dir):
    tables = shop(spark, messy_dir)
    first_batch_df, second_batch_df = (
        sessions.summarize_sessions(tables.stg_events.filter(predicate))
        for predicate in ("event_name < 'p'", "event_name >= 'p'")
    )
    assert_same_rows(
        sessions.merge_session_summaries(first_batch_df.union(second_batch_df)),
        tables.session_summaries,
    )
