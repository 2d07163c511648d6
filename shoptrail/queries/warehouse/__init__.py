"""Staging and full warehouse builds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import staging
from shoptrail.operators.quality import QualityGateError
from shoptrail.plans import build
from shoptrail.plans.stored import compare_builds as compare_stored
from shoptrail.queries.inputs import build_comparison_warehouses, shop, stored
from shoptrail.sources import scratch, shards
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow

logger = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build all twelve tables and return their row counts and the quality gate result, even if the gate fails."""
    tables = shop(spark, data_dir, window)
    warehouse = warehouse or Warehouse.temporary(spark, in_catalog=True)
    summary = build.build_warehouse(tables, warehouse)
    try:
        build.report_analysis_results(tables, warehouse)
    except QualityGateError as error:
        logger.error("%s", error)
    return summary


def compare_builds(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Diff the builds without and with late events, write the added, removed and changed rows, and count them per table."""
    return compare_stored(
        *build_comparison_warehouses(spark, data_dir, window).values(),
        warehouse or Warehouse.temporary(spark),
    )


def materialize_partitioned_tables(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the six large tables partitioned by date and clustered on common filter columns.

    Return the row count of each partition.
    """
    warehouse = warehouse or Warehouse.temporary(spark, in_catalog=True)
    return build.write_partitioned_tables(shop(spark, data_dir, window), warehouse)


def scan_event_shards(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the export as daily shards, then read back and summarize each shard in the window."""
    path = f"{scratch.create_scoped_scratch_dir(spark, 'shards')}/events"
    shards.write_shards(read_input(spark, data_dir, "web_events"), path)
    return shards.summarize_shards(shards.scan_events(spark, path, window))


def stg_events(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write one flattened, typed row per event."""
    return stored("stg_events", spark, data_dir, window, warehouse)


def stg_item_events(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write one row per event and item list position."""
    return stored("stg_item_events", spark, data_dir, window, warehouse)


def extract_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six standard event parameters as typed columns, without filtering by date."""
    events_with_params = staging.extract_params(
        read_input(spark, data_dir, "web_events")
    )
    return events_with_params.select(
        "event_timestamp", "event_name", "user_pseudo_id", *staging.STANDARD_PARAMS
    )
