"""Queries for the session and order fact tables and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import channels, sessions
from shoptrail.queries.inputs import shop, stored
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def fct_sessions(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the session fact table: timing, funnel flags, orders, first touch, user type and channel."""
    return stored("fct_sessions", spark, data_dir, window, warehouse)


def fct_orders(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the order fact table: deduplicated orders, numbered per user, with their session's attributes."""
    return stored("fct_orders", spark, data_dir, window, warehouse)


def session_rollup(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each session's timing, engagement, funnel flags and event counts."""
    return sessions.session_rollup(shop(spark, data_dir, window, warehouse).stg_events)


def session_first_touch(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each session's traffic source, device and geography from its earliest event."""
    return sessions.session_first_touch(
        shop(spark, data_dir, window, warehouse).stg_events
    )


def session_order_totals(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each session's purchase flag, with the order count and revenue attributed to it."""
    sessions_df = shop(spark, data_dir, window, warehouse).fct_sessions
    return sessions_df.select(
        "session_key", "has_purchase", "transaction_count", "session_revenue_usd"
    )


def classify_user_type(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Classify each session as a browser's first session, a returning session, or one with no session number."""
    classified_df = sessions.classify_user_type(
        session_rollup(spark, data_dir, window, warehouse)
    )
    return classified_df.select("session_key", "session_number", "user_type")


def _build_session_acquisition(
    spark: SparkSession, data_dir: str, window: DateWindow, warehouse: Warehouse | None
) -> DataFrame:
    return sessions.session_first_touch(
        shop(spark, data_dir, window, warehouse).stg_events,
        sessions.ACQUISITION_AND_DEVICE_COLUMNS,
    )


def classify_channel(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each session's standard acquisition channel, with the source and medium it is derived from."""
    classified_df = channels.classify_channel(
        _build_session_acquisition(spark, data_dir, window, warehouse)
    )
    return classified_df.select(
        "session_key", "acquisition_source", "acquisition_medium", "acquisition_channel"
    )


def classify_channel_by_rules(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each session's channel according to the custom rule table, with the rule that was applied."""
    rules = read_input(spark, data_dir, "channel_rules")
    return channels.classify_channel_by_rules(
        _build_session_acquisition(spark, data_dir, window, warehouse), rules
    )


def govern_orders(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge duplicate and conflicting purchase events into one row per order."""
    return shop(spark, data_dir, window, warehouse).governed_orders


def sequence_orders(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return deduplicated orders with their per-user sequence number and days since the previous order."""
    return shop(spark, data_dir, window, warehouse).sequenced_orders
