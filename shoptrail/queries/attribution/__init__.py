"""Queries that attribute purchases to channels and pages."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import attribution, staging
from shoptrail.plans.tables import ShopTables
from shoptrail.queries.inputs import shop
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def _build_session_channels(tables: ShopTables) -> DataFrame:
    return attribution.session_channels(
        staging.stg_events(tables.raw, tables.window, attribution.ORIGIN_PARAMS)
    )


def session_source_attribution(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Attribute each order to a channel by the user's first visit, the order's session and the last non-direct session."""
    tables = shop(spark, data_dir, window)
    return attribution.session_source_attribution(
        tables.governed_orders, _build_session_channels(tables)
    )


def markov_channel_attribution(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Allocate conversions across the channels of multi-session journeys using Markov chain removal effects."""
    return attribution.markov_channel_attribution(
        _build_session_channels(shop(spark, data_dir, window))
    )


def landing_page_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return engagement and conversion metrics by landing page and channel."""
    tables = shop(spark, data_dir, window, warehouse)
    return attribution.landing_page_performance(
        tables.stg_events, tables.governed_orders
    )


def page_purchase_probability(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return, for each page, the probability that a visit continuing from it ends in a purchase."""
    return attribution.page_purchase_probability(
        shop(spark, data_dir, window, warehouse).stg_events
    )
