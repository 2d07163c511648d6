"""Jobs on an existing warehouse: audit it, derive marts and reports from it, and compare it with another."""

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, floor, lit, unix_micros, when

from shoptrail.functions.measures import total
from shoptrail.functions.times import MINUTE
from shoptrail.operators import changes, quality
from shoptrail.operators.frames import union_with_label
from shoptrail.operators.performance import DAILY_DIMENSIONS
from shoptrail.operators.products import PRODUCT_COLUMNS
from shoptrail.plans.build import (
    AUDIT_TABLE,
    DELIVERY_LOG_TABLE,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    read_build_window,
    invalidate_audit,
)
from shoptrail.plans.parallel import run_concurrently
from shoptrail.plans.report import report
from shoptrail.plans.tables import ShopTables
from shoptrail.sources.inputs import EVENT_SCHEMA
from shoptrail.sources.scratch import empty_table, scope
from shoptrail.sources.warehouse import PRODUCTION_LAYOUTS, MissingTableError, Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow

AUDITED_TABLES = tuple(
    name
    for name in quality.get_checked_tables(quality.build_standard_checks())
    if name in WAREHOUSE_TABLES
)

BUILD_CHANGES_TABLE = "build_changes"

# Upstream warehouse tables of each fact, mart and report.
TABLE_DEPENDENCIES = {
    "fct_sessions": ("stg_events",),
    "fct_orders": ("stg_events", "fct_sessions"),
    "mart_daily_performance": ("fct_sessions",),
    "mart_weekly_executive": ("fct_sessions",),
    "mart_product_performance": ("stg_item_events",),
    "mart_customer_summary": ("fct_orders",),
    "mart_purchase_cohorts": ("fct_orders",),
    "mart_executive_scorecard": ("fct_sessions", "mart_customer_summary"),
    "mart_conversion_comparisons": ("fct_sessions",),
    "ordered_funnel": ("stg_events",),
    "channel_performance": ("fct_sessions",),
    "device_performance": ("fct_sessions",),
    "user_type_performance": ("fct_sessions",),
    "top_products": ("mart_product_performance",),
    "customer_segments": ("mart_customer_summary",),
    "weekly_trend": ("mart_weekly_executive", "fct_orders"),
}

# Primary key columns of each table. The staging tables have no primary key.
PRIMARY_KEYS = {
    "fct_sessions": ("session_key",),
    "fct_orders": ("order_key",),
    "mart_daily_performance": DAILY_DIMENSIONS,
    "mart_weekly_executive": ("week_start",),
    "mart_product_performance": ("event_date", *PRODUCT_COLUMNS),
    "mart_customer_summary": ("user_pseudo_id",),
    "mart_purchase_cohorts": ("cohort_month", "purchase_month"),
    "mart_executive_scorecard": (),
    "mart_conversion_comparisons": ("comparison_name",),
    AUDIT_TABLE: ("check_name",),
}


def with_stored_layouts(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse with production layouts set for already partitioned tables, so rewrites preserve them."""
    partitioned_tables = filter(warehouse.is_partitioned, PRODUCTION_LAYOUTS)
    return warehouse.with_layouts(
        {name: PRODUCTION_LAYOUTS[name] for name in partitioned_tables}
    )


def load_warehouse(
    warehouse: Warehouse, table_names: Sequence[str] = WAREHOUSE_TABLES
) -> ShopTables:
    """Load the named tables of a build, so downstream tables and reports can be derived without the raw events."""
    window = read_build_window(warehouse)
    if window is None:
        raise MissingTableError(f"no warehouse has been built at {warehouse.location}")
    return ShopTables(empty_table(warehouse.spark, EVENT_SCHEMA), window).load(
        warehouse, *table_names
    )


def audit_warehouse(
    warehouse: Warehouse, raw_events: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the data quality checks on the stored tables and overwrite only the audit table, which gates `publish`.

    The tables are reconciled against the `raw_events` export plus the late rows recorded in the delivery log.
    `window` applies only if the warehouse does not record its own.
    """
    warehouse.require(AUDITED_TABLES)
    tables = ShopTables(raw_events, read_build_window(warehouse) or window).load(
        warehouse, *AUDITED_TABLES
    )
    late_row_count = 0
    if warehouse.exists(DELIVERY_LOG_TABLE):
        late_row_count = (
            warehouse.read(DELIVERY_LOG_TABLE).agg(total("window_rows")).first()[0]
        )
    checks = quality.build_standard_checks(tables.window, late_row_count)
    return warehouse.replace(
        AUDIT_TABLE,
        quality.dq_results(tables.named(quality.get_checked_tables(checks)), checks),
    )


def run_from_warehouse(
    warehouse: Warehouse, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Derive the named results from the stored tables in dependency order, and return the stored DataFrames.

    Facts and marts are overwritten, which invalidates the audit. All other results are written as reports.
    """
    if unknown_names := [
        name for name in table_names if name not in TABLE_DEPENDENCIES
    ]:
        raise ValueError(
            f"{', '.join(unknown_names)} cannot be run from a warehouse; choose from {', '.join(TABLE_DEPENDENCIES)}"
        )
    warehouse.require(
        {source for name in table_names for source in TABLE_DEPENDENCIES[name]}
        - set(table_names)
    )
    warehouse, empty_events = with_stored_layouts(warehouse), empty_table(
        warehouse.spark, EVENT_SCHEMA
    )

    def derive_table(name: str) -> DataFrame:
        return getattr(
            ShopTables(empty_events).load(warehouse, *TABLE_DEPENDENCIES[name]), name
        )

    tables_to_rebuild = set(table_names) & set(WAREHOUSE_TABLES)
    results = {}
    if tables_to_rebuild:
        invalidate_audit(warehouse)
    sorter = TopologicalSorter(
        {
            name: tables_to_rebuild.intersection(TABLE_DEPENDENCIES[name])
            for name in tables_to_rebuild
        }
    )
    sorter.prepare()
    with scope(warehouse.spark):
        while ready := sorter.get_ready():
            results |= run_concurrently(
                warehouse.spark,
                lambda name: warehouse.replace(name, derive_table(name)),
                ready,
            )
            sorter.done(*ready)
    return results | report(
        warehouse,
        {
            name: derive_table(name)
            for name in table_names
            if name not in tables_to_rebuild
        },
    )


def compare_builds(
    old_build: Warehouse, new_build: Warehouse, results: Warehouse
) -> DataFrame:
    """Write the row-level diff of two builds to `results`, and return each table's row counts by change kind."""
    for build in (old_build, new_build):
        build.require(WAREHOUSE_TABLES)
    table_pairs = {
        name: [build.read(name).drop("tested_at") for build in (old_build, new_build)]
        for name in WAREHOUSE_TABLES
    }
    # Events from one visit share most of their string values. Bucketing by time keeps a bot from skewing one task.
    visit_key = "user_pseudo_id", floor(unix_micros("event_ts") / (10 * MINUTE))
    diffs = {
        name: changes.diff_unkeyed_rows(*table_pairs[name], visit_key)
        for name in STAGING_TABLES
    }
    diffs |= {
        name: changes.diff_keyed_rows(*table_pairs[name], key)
        for name, key in PRIMARY_KEYS.items()
    }
    counts_df = results.replace(
        BUILD_CHANGES_TABLE, union_with_label("table_name", diffs)
    ).drop("old_row", "new_row")
    for index, kind in enumerate(("old", "new")):
        row_counts = {
            name: pair[index].select(lit(kind), count("*"))
            for name, pair in table_pairs.items()
        }
        counts_df = counts_df.union(union_with_label("table_name", row_counts))
    kinds = ("old", "new", "removed", "added", "changed")
    summary = counts_df.groupBy("table_name").agg(
        *(
            total(when(col("change_kind") == kind, col("copies"))).alias(f"{kind}_rows")
            for kind in kinds
        )
    )
    return summary.withColumn(
        "unchanged_rows", expr("old_rows - removed_rows - changed_rows")
    )
