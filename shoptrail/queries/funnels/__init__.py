"""Funnel drop-off and cart recovery queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import carts, funnels
from shoptrail.queries.inputs import shop
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def ordered_funnel(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count the sessions that reach each funnel stage in order: product view, cart, checkout and purchase."""
    return shop(spark, data_dir, window, warehouse).ordered_funnel


def funnel_paths(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the timestamps at which each session reaches the four ordered funnel stages."""
    return funnels.funnel_paths(shop(spark, data_dir, window, warehouse).stg_events)


def custom_funnels(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Evaluate analyst-defined ordered funnels with any number of steps."""
    funnel_specs = read_input(spark, data_dir, "funnel_specs")
    return funnels.custom_funnels(
        shop(spark, data_dir, window, warehouse).stg_events, funnel_specs
    )


def funnel_by_segment(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the weakest funnel step and the median time to purchase per channel and device."""
    tables = shop(spark, data_dir, window, warehouse)
    return funnels.funnel_by_segment(
        funnels.funnel_paths(tables.stg_events), tables.slim_sessions
    )


def cross_session_funnel(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compare each user's cross-session funnel progress with their best single session."""
    return funnels.cross_session_funnel(
        shop(spark, data_dir, window, warehouse).stg_events
    )


def cart_recovery(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Match each abandoned cart to the user's next order, if it was placed within seven days."""
    tables = shop(spark, data_dir, window, warehouse)
    return carts.cart_recovery(tables.session_summaries, tables.governed_orders)
