from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from shoptrail.plans import build, publish, refresh
from shoptrail.queries.catalog import expand_sql_references, statement_files
from shoptrail.queries.facts import fct_sessions
from shoptrail.queries.inputs import shop
from shoptrail.queries.loading import refresh_and_release
from shoptrail.sources import files
from shoptrail.sources.deliveries import DeliveryChangedError
from shoptrail.sources.extracts import read_extract
from shoptrail.sources.inputs import INPUT_SCHEMAS, input_path
from shoptrail.sources.warehouse import MissingTableError, Warehouse
from tests.builders import (
    DAY,
    make_arrow_table,
    list_data_files,
    with_delivery_time,
    event,
    make_df,
    timestamp_at,
    item,
    purchase,
    collect_rows,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import stopping_at, unreadable
from tests.releasable_shop import RELEASABLE_EVENTS

QUIET_DAY, QUIET_BUCKET = date(2020, 11, 22), 77

EXPORT_EVENTS = [
    purchase("T1", 10.0, at=5 * DAY, session=2, items=[item(item_revenue_in_usd=10.0)]),
    purchase("T2", 20.0, at=8 * DAY, session=3),
    event(at=10 * DAY, user="u2"),
    purchase("T1", at=20 * DAY, user="quiet", session=QUIET_BUCKET * DAY),
]

LATE_EVENTS = [
    # Reassigns an order from a session with no late events, raises its revenue, and changes the gap to the next order.
    with_delivery_time(
        purchase("T1", 15.0, at=DAY, session=1, items=[item(item_revenue_in_usd=15.0)]),
        30 * DAY,
    ),
    # Moves a session to another date and channel, leaving its old date partition empty.
    with_delivery_time(
        event(at=9 * DAY, user="u2", traffic_source={"medium": "cpc"}), 40 * DAY
    ),
    with_delivery_time(EXPORT_EVENTS[1], 40 * DAY),
    with_delivery_time(event(at=-9 * DAY, user="outside the window"), 41 * DAY),
]


def run_full_rebuild(name, data_dir):
    return run_sql(expand_sql_references(f"FROM ${name}_with_late"), data_dir)


def assert_matches_full_rebuild(warehouse, data_dir, table_names=refresh.CORE_TABLES):
    for name in table_names:
        assert_same_rows(warehouse.read(name), run_full_rebuild(name, data_dir))


def init_warehouse(spark, data_dir, table_names=refresh.CORE_TABLES):
    warehouse = Warehouse.temporary(spark)
    refresh.init_incremental_tables(shop(spark, data_dir), warehouse, table_names)
    return warehouse


def write_late_events(path, rows):
    pq.write_table(make_arrow_table(INPUT_SCHEMAS["late_events"], rows), path)


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_inputs(
        tmp_path, web_events=EXPORT_EVENTS + RELEASABLE_EVENTS, late_events=LATE_EVENTS
    )


def test_refresh_reads_only_affected_partitions_and_is_idempotent(spark, data_dir):
    warehouse = init_warehouse(spark, data_dir)
    late_path = input_path(data_dir, "late_events")
    partition_suffixes = f"={QUIET_DAY}", f"={QUIET_BUCKET}"
    unaffected_files = {
        path
        for path in list_data_files(warehouse.location)
        if path.parent.name.endswith(partition_suffixes)
    }
    with unreadable(unaffected_files):
        refresh.apply_deliveries(warehouse, late_path, timestamp_at(40 * DAY))
        refresh.apply_deliveries(warehouse, late_path)
    files_after_refresh = list_data_files(warehouse.location)
    refresh.apply_deliveries(warehouse, late_path)
    assert list_data_files(warehouse.location) == files_after_refresh
    assert (
        len(unaffected_files) == len(refresh.CORE_TABLES) + 1
        and unaffected_files <= files_after_refresh
    )
    assert sorted(
        collect_rows(
            warehouse.read(build.DELIVERY_LOG_TABLE), "delivery", "window_rows"
        )
    ) == [(0, 0), (1, 1), (2, 2)]
    assert_matches_full_rebuild(warehouse, data_dir)

    write_late_events(late_path, LATE_EVENTS[1:])
    with pytest.raises(DeliveryChangedError, match="late_events.parquet has changed"):
        refresh.apply_deliveries(warehouse, late_path)

    fct_sessions(spark, data_dir, warehouse=warehouse)
    with pytest.raises(MissingTableError, match="not set up for refreshes"):
        refresh.apply_deliveries(warehouse, late_path)


def test_refresh_handles_out_of_order_files_tied_delivery_times_replay_and_restart(
    spark, messy_dir, tmp_path
):
    warehouse = init_warehouse(spark, messy_dir)
    rng = Random(0)
    batches = ([], [], [])
    for row in pq.read_table(input_path(messy_dir, "late_events")).to_pylist():
        rng.choice(batches).append(with_delivery_time(row, rng.choice((50, 60)) * DAY))
    write_late_events(tmp_path / "second.parquet", batches[1])
    with stopping_at(
        Warehouse,
        "replace_partitions",
        lambda _, name, *rest: name == refresh.DAILY_MART,
    ):
        refresh.apply_deliveries(warehouse, str(tmp_path / "second.parquet"))
    for name, rows in zip(("first", "second", "third"), batches):
        write_late_events(tmp_path / f"{name}.parquet", rows)
    refresh.apply_deliveries(warehouse, str(tmp_path))
    assert_matches_full_rebuild(warehouse, messy_dir)


def test_named_delivery_is_applied_exactly_once_and_released_after_repeated_failures(
    spark, data_dir, tmp_path
):
    warehouse = init_warehouse(spark, data_dir, build.WAREHOUSE_TABLES)
    late_df = make_df(spark, "late_events", LATE_EVENTS)
    failure_points = (
        (
            files,
            "move",
            lambda _, path, target: "stg_events/event_date=2020-11-10" in target,
        ),
        (
            Warehouse,
            "replace_partitions",
            lambda _, name, *rest: name == refresh.ORDERS,
        ),
        (Warehouse, "declare", lambda _, name, schema: name == "mart_customer_summary"),
    )
    for failure_point in failure_points:
        with stopping_at(*failure_point):
            refresh.apply_delivery(warehouse, "monday", late_df)
    refresh.apply_delivery(warehouse, "monday", late_df)
    assert_matches_full_rebuild(
        warehouse, data_dir, set(build.WAREHOUSE_TABLES) & set(statement_files())
    )

    write_late_events(tmp_path / "none.parquet", [])
    tables = shop(spark, data_dir)
    destination = str(tmp_path / "releases")
    release_path = refresh.refresh_and_release(
        warehouse, tables.raw, str(tmp_path / "none.parquet"), destination
    )
    for name in set(publish.EXTRACTS) & set(statement_files()):
        expected_df = spark.createDataFrame(run_full_rebuild(name, data_dir)).drop(
            "session_start_ts", "session_end_ts"
        )
        assert_same_rows(
            read_extract(spark, f"{release_path}/{name}", expected_df.schema),
            expected_df,
        )
    assert set(collect_rows(warehouse.read(build.DELIVERY_LOG_TABLE), "source")) == {
        None,
        "monday",
    }


def test_blocked_run_keeps_refreshed_tables_and_previous_release(spark, tmp_path):
    late_events = [
        with_delivery_time(purchase("T1", -1.0), DAY),
        with_delivery_time(purchase("T1", 5.0), 70 * DAY),
    ]
    runs_df = refresh_and_release(
        spark,
        write_inputs(tmp_path, web_events=RELEASABLE_EVENTS, late_events=late_events),
    )
    metrics = {
        (run_number, name): tuple(rest)
        for run_number, name, *rest in collect_rows(runs_df)
    }
    assert len(metrics) == 3 * 19
    assert [metrics[run_number, "fct_sessions"] for run_number in range(3)] == [
        (True, 2, 2, 20, 20),
        (False, 3, 2, 19, 20),
        (True, 3, 3, 25, 25),
    ]
    assert metrics[2, "fct_orders"] == (True, 3, None, 25, None)
    assert metrics[2, "ordered_funnel"] == (True, None, 4, None, None)
