"""Data profiles of the event export. Review these before relying on downstream tables.

Staging keeps every event in the date window, so all profiles except `profile_parameters` read staged events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
)

from shoptrail.functions.keys import order_key
from shoptrail.functions.measures import total
from shoptrail.operators.funnels import PURCHASE_FUNNEL, FunnelStage

_DIMENSIONS = ("acquisition_source", "acquisition_medium", "device_category", "country")


def stage_event_counts(stages: Sequence[FunnelStage] = PURCHASE_FUNNEL) -> list[Column]:
    """Return an event count aggregate expression for each funnel stage."""
    event_names = (stage.event_name for stage in stages)
    return [
        count_if(col("event_name") == name).alias(f"{name}_events")
        for name in event_names
    ]


def profile_coverage(events: DataFrame) -> DataFrame:
    """Return a single row with the date range and exact event, user and session counts."""
    # Spark expands the input once per distinct count, so pre-aggregate by day and session first.
    daily_sessions = events.groupBy(
        "event_date", "user_pseudo_id", "ga_session_id"
    ).agg(count("*").alias("events"))
    return daily_sessions.agg(
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        count_distinct("event_date").alias("day_count"),
        total("events").alias("event_count"),
        count_distinct("user_pseudo_id").alias("pseudonymous_users"),
        count_distinct("user_pseudo_id", "ga_session_id").alias("sessions_with_id"),
    )


def profile_event_taxonomy(events: DataFrame) -> DataFrame:
    """Count events and distinct users per event name, most frequent first."""
    return (
        events.groupBy("event_name")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_pseudo_id").alias("users"),
        )
        .orderBy(desc("event_count"), "event_name")
    )


def profile_parameters(raw: DataFrame) -> DataFrame:
    """Count occurrences and distinct event names per parameter key, most frequent first."""
    return (
        raw.select("event_name", explode("event_params.key").alias("parameter_name"))
        .groupBy("parameter_name")
        .agg(
            count("*").alias("parameter_occurrences"),
            count_distinct("event_name").alias("event_names_using_parameter"),
        )
        .orderBy(desc("parameter_occurrences"), "parameter_name")
    )


def profile_completeness(events: DataFrame) -> DataFrame:
    """Return a single row counting events with a missing user id, session id, source, medium, device or country."""
    return events.agg(
        count("*").alias("event_count"),
        count_if(isnull("user_pseudo_id")).alias("events_missing_user_pseudo_id"),
        count_if(isnull("ga_session_id")).alias("events_missing_ga_session_id"),
        *(
            count_if(coalesce(name, lit("")) == "").alias(f"events_missing_{name}")
            for name in _DIMENSIONS
        ),
    )


def profile_purchases(events: DataFrame) -> DataFrame:
    """Return a single row of purchase tracking metrics: unusable ids, duplicates, and missing or negative revenue.

    Unlike the order fact table, this includes purchases without a session. Purchases with a null order key
    are counted as duplicates.
    """
    purchases = events.filter("event_name = 'purchase'").withColumn(
        "order_key", order_key()
    )
    return purchases.selectExpr(
        "count(*) AS purchase_event_count",
        "count(*) - count(transaction_id) AS purchases_without_usable_transaction_id",
        "count(DISTINCT order_key) FILTER (WHERE transaction_id IS NOT NULL)"
        " AS distinct_customer_transaction_ids",
        "count(DISTINCT order_key) AS governed_order_keys",
        "sum(coalesce(purchase_revenue_usd, 0)) AS purchase_event_revenue_usd",
        "count(*) - count(purchase_revenue_usd) AS purchases_missing_revenue",
        "count_if(purchase_revenue_usd < 0) AS purchases_with_negative_revenue",
        "count(*) - count(DISTINCT order_key) AS duplicate_purchase_event_rows",
    )


def profile_daily_funnel(events: DataFrame) -> DataFrame:
    """Count events per funnel stage for each day that has events."""
    return events.groupBy("event_date").agg(*stage_event_counts()).orderBy("event_date")


EVENT_PROFILES = (
    profile_coverage,
    profile_event_taxonomy,
    profile_completeness,
    profile_purchases,
    profile_daily_funnel,
)
