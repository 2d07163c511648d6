from datetime import date

import pytest

from shoptrail import DateWindow
from shoptrail.functions.params import string_param
from shoptrail.functions.times import parse_shard_date
from shoptrail.operators import profiling, staging
from tests.builders import (
    DAY,
    collect_by_key,
    event,
    make_df,
    timestamp_at,
    item,
    param,
    purchase,
    collect_rows,
    make_shop_tables,
)


def test_session_engaged_is_parsed_from_integer_or_integer_string(spark):
    cases = {
        1: 1,
        "1": 1,
        "01": 1,
        " +2\t": 2,
        "-3": -3,
        "1.0": None,
        "true": None,
        "": None,
        "9" * 20: None,
    }
    tables = make_shop_tables(
        spark, *(event(params={"session_engaged": value}) for value in cases)
    )
    assert collect_rows(tables.stg_events, "session_engaged") == list(cases.values())


def test_duplicate_parameter_resolves_to_max_value(spark):
    entries = [param("ga_session_id", value) for value in (5, None, 7, "9", -8)] + [
        None,
        param(None, 99),
    ]
    tables = make_shop_tables(
        spark, event(event_params=entries), event(event_params=entries[::-1])
    )
    assert collect_rows(tables.stg_events, "session_key") == ["u1.7", "u1.7"]


def test_string_parameters_are_ordered_by_code_point(spark):
    raw_df = make_df(
        spark,
        "web_events",
        [event(event_params=[param("term", text) for text in ("ｘ", "𝒳", "z")])],
    )
    assert collect_rows(
        staging.extract_params(raw_df, {"term": string_param}), "term"
    ) == ["𝒳"]


def test_events_without_user_or_session_id_are_staged_but_excluded_from_sessions(spark):
    tables = make_shop_tables(
        spark,
        event(user=None),
        event(session=None),
        event(event_params=None),
        event(user=""),
    )
    assert collect_rows(tables.stg_events, "session_key") == [None, None, None, ".1"]
    assert collect_rows(tables.fct_sessions, "session_key") == [".1"]


def test_date_window_filters_on_valid_shard_date_not_event_timestamp(spark):
    shard_names = (
        "20201031",
        "20201101",
        "20201131",
        "2020-11-02",
        "202011020",
        "20210131",
        "20210201",
    )
    staged_df = make_shop_tables(
        spark, *(event(event_date=name) for name in shard_names)
    ).stg_events
    assert collect_rows(staged_df, "event_date") == [
        date(2020, 11, 1),
        date(2021, 1, 31),
    ]
    assert collect_rows(staged_df, "event_ts") == [timestamp_at(0), timestamp_at(0)]


def test_parse_shard_date_accepts_only_valid_yyyymmdd(spark):
    valid = {
        "20200229": date(2020, 2, 29),
        "00010101": date(1, 1, 1),
        "99991231": date(9999, 12, 31),
    }
    malformed = (
        "20201115"[:i] + char + "20201115"[i + 1 :]
        for i in range(8)
        for char in (*" \t-+T:.٣", "")
    )
    expected = valid | dict.fromkeys(
        ["20210229", "20201301", "20201100", "20201115 ", "", None, *malformed]
    )
    names_df = make_df(spark, "name STRING", [(name,) for name in expected])
    assert (
        collect_by_key(
            names_df.withColumn("day", parse_shard_date("name")), "name", "day"
        )
        == expected
    )


def test_stg_events_accepts_custom_date_window(spark):
    raw_df = make_df(spark, "web_events", [event(at=0), event(at=400 * DAY)])
    staged_df = staging.stg_events(raw_df, DateWindow.parse("2021-12-01", "2021-12-31"))
    assert collect_rows(staged_df, "event_date") == [date(2021, 12, 7)]


def test_date_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        DateWindow.parse("2021-01-02", "2021-01-01")


def test_only_empty_and_placeholder_transaction_ids_become_null(spark):
    tables = make_shop_tables(
        spark,
        *(
            purchase(transaction_id)
            for transaction_id in ("", "(not set)", " ", "(Not Set)")
        )
    )
    assert collect_rows(tables.stg_events, "transaction_id") == [
        None,
        None,
        " ",
        "(Not Set)",
    ]


def test_item_events_preserve_offset_and_default_quantity_to_one(spark):
    item_lists = ([item("A", quantity=0), None, item("A")], [], None)
    tables = make_shop_tables(
        spark, *(event("view_item", items=items) for items in item_lists)
    )
    assert collect_rows(tables.stg_events, "items_in_event") == [3, 0, None]
    item_rows = collect_rows(
        tables.stg_item_events, "item_offset", "item_id", "quantity"
    )
    assert item_rows == [(0, "A", 0), (1, None, 1), (2, "A", 1)]


def test_purchase_profile_counts_purchases_without_keys_as_duplicates(spark):
    raw_df = make_df(
        spark,
        "web_events",
        [purchase("T1"), purchase("T1", None), purchase(None, -1.0, session=None)],
    )
    assert collect_rows(profiling.profile_purchases(staging.stg_events(raw_df))) == [
        (3, 1, 1, 1, 9.0, 1, 1, 2)
    ]
