"""Physical plan properties that keep queries efficient on large datasets."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from shoptrail.plans import build
from shoptrail.queries.catalog import discover_queries
from shoptrail.queries.inputs import shop
from shoptrail.sources.warehouse import Warehouse


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a Spark session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize(
    ("table", "scans", "shuffles"),
    [
        ("stg_events", 1, 0),
        ("stg_item_events", 1, 0),
        ("session_summaries", 1, 1),
        ("governed_orders", 1, 1),
        ("governed_items", 2, 1),
        ("fct_sessions", 2, 3),
        ("ordered_funnel", 1, 4),
    ],
)
def test_scan_and_shuffle_counts(cluster, shop_dir, table, scans, shuffles):
    operators = get_plan_operators(getattr(shop(cluster, shop_dir), table))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)


@pytest.mark.parametrize(
    "table",
    [
        "fct_orders",
        "mart_product_performance",
        "mart_executive_scorecard",
        "dq_results",
        "ordered_funnel",
    ],
)
def test_warehouse_tables_avoid_python_udfs_and_cross_joins(cluster, shop_dir, table):
    operators = " ".join(get_plan_operators(getattr(shop(cluster, shop_dir), table)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|Broadcast", operators
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        ("ordered_funnel", ["items", "string_value", "device", "ecommerce"]),
        ("govern_orders", ["items", "string_value", "traffic_source"]),
        ("channel_performance", ["items", "string_value", "geo", "browser"]),
        ("daily_trend", ["items", "traffic_source", "device"]),
        ("top_products", ["item_variant", "price", "item_category3", "device"]),
        ("profile_daily_funnel", ["event_params", "user_pseudo_id"]),
    ],
)
def test_unused_fields_are_pruned(cluster, shop_dir, query, unread):
    schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_query_plan(discover_queries()[query](cluster, shop_dir)),
        )
    )
    read_fields = re.findall(r"(\w+):", schemas)
    assert "event_date" in read_fields
    assert [field for field in unread if field in read_fields] == []


def test_filters_are_pushed_down_without_repeating_param_extraction(cluster, shop_dir):
    plan = get_query_plan(shop(cluster, shop_dir).governed_orders)
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(event_name,purchase)" in pushed_filters
        and "In(event_date" in pushed_filters
    )
    assert not any(
        "event_params" in condition for condition in re.findall("Condition : .*", plan)
    )


@pytest.mark.parametrize(
    ("query", "event_scans", "fan_out"),
    [
        ("custom_funnels", 1, "funnel"),
        ("product_user_rates", 2, "filter_id"),
        ("filtered_kpis", 2, "filter_id"),
    ],
)
def test_session_and_user_shuffles_do_not_fan_out_per_definition(
    cluster, shop_dir, query, event_scans, fan_out
):
    plan = get_query_plan(discover_queries()[query](cluster, shop_dir))
    assert len(re.findall("Location: .*web_events", plan)) == event_scans
    large_shuffles = re.findall(
        r"hashpartitioning\(.*(?:session_key|user_pseudo_id).*", plan
    )
    assert large_shuffles and not any(fan_out in keys for keys in large_shuffles)


def test_only_parameter_profile_scans_raw_export_during_build(
    cluster, empty_dir, monkeypatch
):
    profiles = {}
    monkeypatch.setattr(build, "report", lambda _, tables: profiles.update(tables))
    monkeypatch.setattr(build, "MODEL_STEPS", ())
    monkeypatch.setattr(build, "warehouse_summary", lambda _: None)
    build.build_warehouse(shop(cluster, empty_dir), Warehouse.temporary(cluster))
    raw_profiles = [
        name
        for name, df in profiles.items()
        if any("web_events" in path for path in df.inputFiles())
    ]
    assert len(profiles) == 6 and raw_profiles == ["profile_parameters"]
