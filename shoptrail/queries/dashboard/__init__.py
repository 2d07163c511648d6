"""Queries for the dashboard's KPI cards, charts and drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import dashboard, performance
from shoptrail.plans import publish
from shoptrail.queries.inputs import shop
from shoptrail.sources import scratch
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return revenue, sessions, conversion and order value from the scorecard's CSV snapshot."""
    snapshot_dir = scratch.create_scoped_scratch_dir(spark, "snapshots")
    tables = shop(spark, data_dir, window, warehouse)
    publish.export_extracts(
        tables.keep("governed_orders").named(["mart_executive_scorecard"]), snapshot_dir
    )
    return publish.read_published_cards(spark, snapshot_dir)


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the data points of the five charts from their CSV snapshots."""
    snapshot_dir = scratch.create_scoped_scratch_dir(spark, "snapshots")
    tables = shop(spark, data_dir, window, warehouse)
    tables.keep("governed_orders").keep("slim_sessions")
    publish.export_extracts(tables.named(dashboard.CHARTED_SNAPSHOTS), snapshot_dir)
    return publish.read_published_series(spark, snapshot_dir)


def filtered_kpis(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return KPIs with exact distinct user counts for each saved filter."""
    filters = read_input(spark, data_dir, "dashboard_filters")
    return dashboard.filtered_kpis(
        shop(spark, data_dir, window, warehouse).fct_sessions, filters, window
    )


def filtered_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the five KPI cards for each saved filter, with the latest week-over-week change."""
    filters = read_input(spark, data_dir, "dashboard_filters")
    return dashboard.filtered_kpi_cards(
        shop(spark, data_dir, window, warehouse).fct_sessions, filters, window
    )


def product_user_rates(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each product's add-to-cart and purchasing users relative to its viewers, for each saved filter."""
    filters = read_input(spark, data_dir, "dashboard_filters")
    return dashboard.product_user_rates(
        shop(spark, data_dir, window, warehouse).governed_items, filters, window
    )


def kpi_weekly_change(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the relative week-over-week change in the five headline KPIs."""
    return dashboard.kpi_weekly_change(
        shop(spark, data_dir, window, warehouse).mart_weekly_executive
    )


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return daily revenue and conversion with their rolling seven-day values."""
    sessions = shop(spark, data_dir, window, warehouse).fct_sessions
    return dashboard.daily_trend(
        performance.session_kpis(sessions, ["session_date"], dashboard.TREND_MEASURES)
    )


def segment_shares(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each segment's share of sessions (or purchasers), orders and revenue."""
    tables = shop(spark, data_dir, window, warehouse).keep("governed_orders")
    return dashboard.segment_shares(tables.slim_sessions, tables.mart_customer_summary)


def kpi_cube(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return KPIs with exact distinct user counts for every drill-down by week, channel, device, country and user type."""
    return dashboard.kpi_cube(shop(spark, data_dir, window, warehouse).fct_sessions)
