"""Incremental loading: JSON feed ingestion, late-arriving events and table refreshes."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators import staging
from shoptrail.operators.changes import DOUBLE_TOLERANCE, with_change_kind
from shoptrail.operators.quality import QualityGateError
from shoptrail.plans import publish, refresh
from shoptrail.queries.inputs import shop
from shoptrail.sources import feed, scratch, shards
from shoptrail.sources.inputs import input_path, read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow

logger = logging.getLogger(__name__)

# Late events are applied in two batches: those delivered before 2021-01-01, then all the rest.
REFRESH_CUTOFFS = (datetime(2021, 1, 1, tzinfo=UTC), None)


def ingest_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed into daily shards, quarantine rejected lines, and return the status of each line."""
    feed_dir = scratch.create_scoped_scratch_dir(spark, "feed")
    ingested = feed.ingest_feed(
        read_input(spark, data_dir, "event_feed"),
        f"{feed_dir}/events",
        f"{feed_dir}/quarantine",
    )
    accepted = staging.flatten_events(ingested.accepted, keep=["line_id"]).select(
        "line_id",
        lit(feed.STATUS_ACCEPTED).alias("status"),
        "event_date",
        "event_ts",
        "event_name",
        "user_pseudo_id",
        "session_key",
        "country",
        "purchase_revenue_usd",
        "items_in_event",
    )
    return accepted.unionByName(
        ingested.quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def merge_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as daily shards, insert the late events not already present, and return daily row counts."""
    raw_events = read_input(spark, data_dir, "web_events")
    path = f"{scratch.create_scoped_scratch_dir(spark, 'shards')}/events"
    shards.write_shards(raw_events, path)
    merge_counts = shards.merge_late_events(
        read_input(spark, data_dir, "late_events"), path
    )
    shard_counts = shards.count_rows_per_day(
        existing_rows=raw_events, stored_rows=shards.read_shards(spark, path)
    )
    counts = shard_counts.join(merge_counts, "event_date", "full").fillna(0)
    return counts.select(
        "event_date", "existing_rows", "inserted_rows", "skipped_rows", "stored_rows"
    )


def _init_incremental_warehouse(
    spark: SparkSession, data_dir: str, window: DateWindow, *table_names: str
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    refresh.init_incremental_tables(
        shop(spark, data_dir, window), warehouse, table_names
    )
    return warehouse


def _refresh_and_read(
    warehouse: Warehouse, data_dir: str, table_name: str
) -> DataFrame:
    for cutoff in REFRESH_CUTOFFS:
        refresh.apply_deliveries(warehouse, input_path(data_dir, "late_events"), cutoff)
    return warehouse.read(table_name)


def refresh_fct_sessions(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the session fact table, upsert from late events, and label each session with its change type."""
    warehouse = _init_incremental_warehouse(spark, data_dir, window, refresh.SESSIONS)
    before = scratch.materialize(warehouse.read(refresh.SESSIONS))
    after = _refresh_and_read(warehouse, data_dir, refresh.SESSIONS)
    return with_change_kind(after, before, "session_key", DOUBLE_TOLERANCE)


def refresh_fct_orders(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the order fact table, upsert from late events, and label each order with its change type."""
    warehouse = _init_incremental_warehouse(spark, data_dir, window, refresh.ORDERS)
    before = scratch.materialize(warehouse.read(refresh.ORDERS))
    return with_change_kind(
        _refresh_and_read(warehouse, data_dir, refresh.ORDERS), before, "order_key"
    )


def refresh_daily_mart(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the daily mart, then recompute only the dates affected by late events."""
    warehouse = _init_incremental_warehouse(
        spark, data_dir, window, *refresh.CORE_TABLES
    )
    return _refresh_and_read(warehouse, data_dir, refresh.DAILY_MART)


def refresh_and_release(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Build all tables and refresh them twice.

    After each run, publish if the quality gate passes, then compare the warehouse with the current release.
    """
    tables = shop(spark, data_dir, window)
    warehouse = Warehouse.temporary(spark)
    run_results = []
    late_path = input_path(data_dir, "late_events")
    destination = destination or scratch.create_scoped_scratch_dir(spark, "published")
    for run_number in range(len(REFRESH_CUTOFFS) + 1):
        try:
            if run_number:
                refresh.refresh_and_release(
                    warehouse,
                    tables.raw,
                    late_path,
                    destination,
                    REFRESH_CUTOFFS[run_number - 1],
                )
            else:
                refresh.init_incremental_tables(tables, warehouse)
                publish.publish(warehouse, destination)
            released = True
        except QualityGateError as error:
            logger.error("run %d: %s", run_number, error)
            released = False
        comparison = publish.compare_warehouse_to_release(warehouse, destination)
        name_col, *metric_cols = comparison.columns
        run_results.append(
            comparison.selectExpr(
                f"{run_number}L AS run_number",
                name_col,
                f"{released} AS run_released",
                *metric_cols,
            )
        )
    return reduce(DataFrame.union, run_results)
