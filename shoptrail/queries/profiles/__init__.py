"""Data profiling queries for the raw export."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import profiling
from shoptrail.queries.inputs import shop
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def profile_coverage(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the date coverage and the event, user and session counts."""
    return profiling.profile_coverage(shop(spark, data_dir, window).stg_events)


def profile_event_taxonomy(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count events and distinct users per event name."""
    return profiling.profile_event_taxonomy(shop(spark, data_dir, window).stg_events)


def profile_parameters(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count occurrences and distinct event types per event parameter."""
    return profiling.profile_parameters(shop(spark, data_dir, window).source_events)


def profile_completeness(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count events with a missing user, session, traffic source, device or country."""
    return profiling.profile_completeness(shop(spark, data_dir, window).stg_events)


def profile_purchases(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count purchase events that have no usable ID, are duplicates, or lack valid revenue."""
    return profiling.profile_purchases(shop(spark, data_dir, window).stg_events)


def profile_daily_funnel(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count the four funnel events per day to expose tracking gaps."""
    return profiling.profile_daily_funnel(shop(spark, data_dir, window).stg_events)
