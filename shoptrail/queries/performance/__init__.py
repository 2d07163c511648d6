"""Traffic, conversion and revenue by day, week, channel, device and user type."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audience, performance
from shoptrail.queries.inputs import shop, stored
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def mart_daily_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all KPIs by day, traffic source, device, country and user type."""
    return stored("mart_daily_performance", spark, data_dir, window, warehouse)


def weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate traffic, funnel and revenue totals by week, with weeks starting on Monday."""
    return performance.weekly_rollup(
        shop(spark, data_dir, window, warehouse).fct_sessions
    )


def mart_weekly_executive(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the weekly totals with week-over-week changes and a four-week moving average of revenue."""
    return stored("mart_weekly_executive", spark, data_dir, window, warehouse)


def mart_executive_scorecard(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write one row of headline totals and rates for the whole window."""
    return stored(
        "mart_executive_scorecard",
        spark,
        data_dir,
        window,
        warehouse,
        shared=["governed_orders"],
    )


def channel_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rank acquisition channels by revenue, with conversion and order value."""
    return shop(spark, data_dir, window, warehouse).channel_performance


def device_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return traffic, cart activity, conversion and revenue per device category."""
    return shop(spark, data_dir, window, warehouse).device_performance


def user_type_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compare new and returning sessions on traffic, conversion and order value."""
    return shop(spark, data_dir, window, warehouse).user_type_performance


def weekly_trend(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return weekly revenue and conversion, with the share of orders without revenue as a data quality indicator."""
    return shop(spark, data_dir, window, warehouse).keep("governed_orders").weekly_trend


def traffic_up_conversion_down(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find the weeks in which sessions rose but conversion fell for a channel and device."""
    return performance.traffic_up_conversion_down(
        shop(spark, data_dir, window, warehouse).slim_sessions
    )


def weekly_conversion_alerts(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Flag weekly changes in a channel's conversion rate that are large enough to investigate."""
    return performance.weekly_conversion_alerts(
        shop(spark, data_dir, window, warehouse).slim_sessions
    )


def approx_distinct_users(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate daily, weekly and four-week active users per channel using only the stored daily sketches."""
    sketches = audience.daily_user_sketches(
        shop(spark, data_dir, window, warehouse).slim_sessions
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return audience.approx_distinct_users(
        warehouse.replace("daily_user_sketches", sketches)
    )
