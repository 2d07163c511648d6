"""Data quality checks and monitors."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import monitoring, quality
from shoptrail.plans.build import write_tables
from shoptrail.plans.stored import AUDITED_TABLES, audit_warehouse
from shoptrail.queries.inputs import shop
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def dq_results(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Audit the current warehouse tables and write the results. If no audited table exists, build the tables first."""
    tables = shop(spark, data_dir, window)
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        write_tables(tables, warehouse, AUDITED_TABLES)
    elif not any(map(warehouse.exists, AUDITED_TABLES)):
        write_tables(tables, warehouse)
        return tables.dq_results
    return audit_warehouse(warehouse, tables.raw, window)


def dq_warning_checks(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Run the five warning-level tracking checks, which are reported with a release but never block it."""
    tables = shop(spark, data_dir, window)
    # These checks use none of the columns that the fact tables add, so the upstream tables are sufficient.
    tables_to_check = {
        "stg_events": tables.stg_events,
        "fct_sessions": tables.session_summaries,
        "fct_orders": tables.governed_orders,
    }
    return quality.run_checks(tables_to_check, quality.WARNING_CHECKS).drop(
        "expectation"
    )


def tracking_outage_days(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Flag, for each day and funnel event, whether volume dropped sharply below its recent baseline."""
    return monitoring.tracking_outage_days(
        read_input(spark, data_dir, "web_events"), window
    )


def delivery_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data per day, and flag the days that stayed incomplete for too long."""
    raw_events = read_input(spark, data_dir, "web_events")
    late_events = read_input(spark, data_dir, "late_events")
    return monitoring.delivery_freshness(raw_events, late_events)
