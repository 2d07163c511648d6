"""Rebuild the reporting warehouse from raw events: staging, facts, marts, audit, quality gate and analysis results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shoptrail.operators.frames import union_with_label
from shoptrail.operators.profiling import EVENT_PROFILES, profile_parameters
from shoptrail.operators.quality import enforce_quality_gate
from shoptrail.plans.report import report
from shoptrail.plans.tables import ShopTables
from shoptrail.sources import files
from shoptrail.sources.warehouse import PRODUCTION_LAYOUTS, Warehouse
from shoptrail.window import DateWindow

logger = logging.getLogger(__name__)

AUDIT_TABLE = "dq_results"
DELIVERY_LOG_TABLE = "delivery_log"

STAGING_TABLES = ("stg_events", "stg_item_events")

# Tables within a step depend only on earlier steps and are built concurrently.
MODEL_STEPS = (
    (
        "fct_sessions",
        "mart_product_performance",
        "mart_customer_summary",
        "mart_purchase_cohorts",
    ),
    (
        "fct_orders",
        "mart_daily_performance",
        "mart_weekly_executive",
        "mart_executive_scorecard",
        "mart_conversion_comparisons",
    ),
    (AUDIT_TABLE,),
)

WAREHOUSE_TABLES = (*STAGING_TABLES, *(name for step in MODEL_STEPS for name in step))

ANALYSIS_RESULTS = (
    "mart_executive_scorecard",
    "ordered_funnel",
    "channel_performance",
    "device_performance",
    "top_products",
    "customer_segments",
    "weekly_trend",
)


def _get_window_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/_window.json"


def read_build_window(warehouse: Warehouse) -> DateWindow | None:
    """Return the date window covered by all warehouse tables, or None if they were not built for a single window."""
    bounds = files.read_json(warehouse.spark, _get_window_path(warehouse))
    return bounds and DateWindow.parse(*bounds)


def invalidate_audit(warehouse: Warehouse) -> None:
    """Truncate the audit table so that stale results are not applied to tables that are about to change."""
    if warehouse.exists(AUDIT_TABLE):
        warehouse.truncate(AUDIT_TABLE)


def invalidate_build_metadata(warehouse: Warehouse, window: DateWindow) -> None:
    """Clear the metadata that becomes stale when a table is rebuilt from the export for `window`."""
    invalidate_audit(warehouse)
    if warehouse.exists(DELIVERY_LOG_TABLE):
        warehouse.truncate(DELIVERY_LOG_TABLE)
    if read_build_window(warehouse) not in (None, window):
        files.write_json(warehouse.spark, _get_window_path(warehouse), None)


def write_tables(
    tables: ShopTables,
    warehouse: Warehouse,
    names: Sequence[str] = WAREHOUSE_TABLES,
    shared: Sequence[str] = (),
) -> None:
    """Overwrite the named warehouse tables in dependency order, stopping at the first error.

    Every table is fully overwritten, so the job is idempotent and can be rerun after any failure. Tables from a
    previous build are invalidated up front. `shared` lists post-staging intermediate results the caller will reuse.
    """
    invalidate_build_metadata(warehouse, tables.window)
    for name in WAREHOUSE_TABLES:
        warehouse.withdraw(name)
    files.write_json(
        tables.spark,
        _get_window_path(warehouse),
        [str(tables.window.start), str(tables.window.end)],
    )
    for step in (STAGING_TABLES, *MODEL_STEPS):
        selected_names = [name for name in step if name in names]
        tables.store(warehouse, *selected_names)
        logger.info("stored in %s: %s", warehouse.location, ", ".join(selected_names))
        if step is STAGING_TABLES:
            tables.keep("governed_orders", *shared)


def build_warehouse(tables: ShopTables, warehouse: Warehouse) -> DataFrame:
    """Overwrite all twelve tables, report the source profiles and return the `warehouse_summary`."""
    write_tables(tables, warehouse)
    # Staging retains every event, so only the parameters need to be profiled on the raw export.
    profiles = {
        profiler.__name__: profiler(tables.stg_events) for profiler in EVENT_PROFILES
    }
    report(
        warehouse,
        profiles
        | {profile_parameters.__name__: profile_parameters(tables.source_events)},
    )
    return warehouse_summary(warehouse)


def report_analysis_results(
    tables: ShopTables, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Report and return a build's audit and analysis results if it passes the quality gate.

    Raises `QualityGateError` if the gate fails. Nothing is rolled back, so the tables can be inspected.
    """
    audit = enforce_quality_gate(tables.dq_results, see=warehouse.address(AUDIT_TABLE))
    return report(warehouse, {"audit": audit, **tables.named(ANALYSIS_RESULTS)})


def warehouse_summary(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row and column counts, and whether the stored audit passes the quality gate."""
    stored_tables = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    gate_passed = (
        stored_tables[AUDIT_TABLE]
        .selectExpr("every(status != 'FAIL') IS TRUE")
        .first()[0]
    )
    table_sizes = {
        name: table.selectExpr(
            "count(*) AS row_count", f"{len(table.columns)}L AS column_count"
        )
        for name, table in stored_tables.items()
    }
    return union_with_label("table_name", table_sizes).withColumn(
        "gate_passed", lit(gate_passed)
    )


def write_partitioned_tables(tables: ShopTables, warehouse: Warehouse) -> DataFrame:
    """Write the six large tables in the production layout and return the stored row count of each partition."""
    warehouse = warehouse.with_layouts(PRODUCTION_LAYOUTS)
    write_tables(tables, warehouse, list(PRODUCTION_LAYOUTS))
    partition_dates = {
        name: table.select(
            col(PRODUCTION_LAYOUTS[name].partition_by).alias("partition_date")
        )
        for name, table in tables.named(PRODUCTION_LAYOUTS).items()
    }
    return (
        union_with_label("table_name", partition_dates)
        .groupBy("table_name", "partition_date")
        .agg(count("*").alias("row_count"))
    )
