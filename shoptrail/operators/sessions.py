"""Session fact table. Sessions are identified by session ID and are never split by inactivity or at midnight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.functions.keys import session_id_from_key, session_key
from shoptrail.functions.text import fill_not_set
from shoptrail.operators.channels import STANDARD_RULES, ChannelRule, classify_channel
from shoptrail.operators.staging import filter_session_events

SESSION_KEY_COLUMNS = ["session_key", "user_pseudo_id"]

# The components of the session key. Events are grouped by these because a leading numeric column sorts faster
# than a string, and joins on them reuse the aggregation's partitioning.
SESSION_ID_COLUMNS = ["ga_session_id", "user_pseudo_id"]

ACQUISITION_AND_DEVICE_COLUMNS = (
    "acquisition_source",
    "acquisition_medium",
    "acquisition_campaign",
    "device_category",
)
FIRST_TOUCH_COLUMNS = (
    *ACQUISITION_AND_DEVICE_COLUMNS,
    "operating_system",
    "browser",
    "country",
    "region",
)

EVENT_FLAGS = {
    "has_session_start": "session_start",
    "has_product_view": "view_item",
    "has_add_to_cart": "add_to_cart",
    "has_view_cart": "view_cart",
    "has_begin_checkout": "begin_checkout",
    "has_add_shipping_info": "add_shipping_info",
    "has_add_payment_info": "add_payment_info",
    "has_purchase": "purchase",
}

EVENT_COUNTS = {
    "page_view_count": "page_view",
    "product_view_event_count": "view_item",
    "add_to_cart_event_count": "add_to_cart",
}

# Summary column -> (aggregate function, per-event expression). Only min, max and sum are used, so large sessions
# are partially aggregated before the shuffle, and summaries from separate deliveries can be merged.
_SUMMARY_AGGREGATES = {
    "session_date": ("min", "event_date"),
    "session_start_ts": ("min", "event_ts"),
    "session_end_ts": ("max", "event_ts"),
    "session_number": ("max", "ga_session_number"),
    "event_count": ("sum", "1"),
    "engagement_time_msec": ("sum", "coalesce(engagement_time_msec, 0)"),
    "is_engaged_session": ("max", "if(session_engaged = 1, 1L, 0L)"),
    **{
        flag: ("max", f"if(event_name = '{event}', 1L, 0L)")
        for flag, event in EVENT_FLAGS.items()
    },
    **{
        count: ("sum", f"if(event_name = '{event}', 1, 0)")
        for count, event in EVENT_COUNTS.items()
    },
    "first_event": ("min", "touch"),
}

ROLLUP_COLUMNS = (
    *SESSION_KEY_COLUMNS,
    "session_date",
    "session_start_ts",
    "session_end_ts",
    "session_number",
    "event_count",
    "engagement_time_seconds",
    "is_engaged_session",
    *EVENT_FLAGS,
    *EVENT_COUNTS,
)


def _aggregate_by_session(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy(*SESSION_ID_COLUMNS).agg(
        session_key().alias("session_key"), *aggregates
    )


def summarize_sessions(
    events: DataFrame,
    *extra_aggs: Column,
    first_touch: Sequence[str] = FIRST_TOUCH_COLUMNS,
) -> DataFrame:
    """Aggregate events into one mergeable summary row per session, including any `extra_aggs`.

    `first_touch` may be a prefix of the full list, so that the remaining columns are pruned. Later fields only
    break ties between events that match on all earlier ones, so dropping them does not affect the prefix's values.
    """
    touch_struct = F.expr(
        f"struct(event_ts, event_bundle_sequence_id, {', '.join(first_touch)})"
    )
    aggregates = (
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in _SUMMARY_AGGREGATES.items()
    )
    return _aggregate_by_session(
        filter_session_events(events, "ga_session_id").withColumn(
            "touch", touch_struct
        ),
        *aggregates,
        *extra_aggs,
    )


def merge_session_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries of disjoint sets of events into one summary per session."""
    aggregates = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _SUMMARY_AGGREGATES.items()
    )
    return _aggregate_by_session(summaries, *aggregates)


def _get_first_touch_columns(summaries: DataFrame) -> list[str]:
    return [
        name
        for name in summaries.schema["first_event"].dataType.names
        if name in FIRST_TOUCH_COLUMNS
    ]


def _flatten_summaries(summaries: DataFrame) -> DataFrame:
    first_touch = {
        name: fill_not_set(f"first_event.{name}")
        for name in _get_first_touch_columns(summaries)
    }
    return summaries.withColumns(
        {"engagement_time_seconds": col("engagement_time_msec") / 1000} | first_touch
    )


def session_rollup(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return timing, engagement, funnel event flags and counts, and any `extra_aggs` for each session."""
    summaries = summarize_sessions(
        events, *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
    )
    return _flatten_summaries(summaries).selectExpr(*ROLLUP_COLUMNS, *extra_aggs)


def session_first_touch(
    events: DataFrame, fields: Sequence[str] = FIRST_TOUCH_COLUMNS
) -> DataFrame:
    """Return the traffic source, device and location of each session's earliest event.

    Missing values are never filled from later events. Timestamp ties are broken by bundle sequence ID, then
    by the field values.
    """
    return _flatten_summaries(
        summarize_sessions(events, first_touch=fields)
    ).selectExpr("session_key", *fields)


def classify_user_type(sessions: DataFrame) -> DataFrame:
    """Add `user_type`, which classifies a session as new, returning or unknown by its session number."""
    session_number = col("session_number")
    user_type = when(session_number == 1, "New Session").when(
        session_number > 1, "Returning Session"
    )
    return sessions.withColumn("user_type", user_type.otherwise("Unknown Session"))


def enrich_sessions(
    summaries: DataFrame, rules: Sequence[ChannelRule] = STANDARD_RULES
) -> DataFrame:
    """Add the session attributes that do not depend on orders: first touch, user type and channel."""
    return classify_channel(classify_user_type(_flatten_summaries(summaries)), rules)


def session_order_totals(sessions: DataFrame, governed_orders: DataFrame) -> DataFrame:
    """Add the count and revenue of the deduplicated orders attributed to each session."""
    order_totals = governed_orders.groupBy(
        session_id_from_key().alias("ga_session_id"), "user_pseudo_id"
    ).agg(
        F.count("*").alias("transaction_count"),
        F.sum("order_revenue_usd").alias("session_revenue_usd"),
    )
    return sessions.join(order_totals, SESSION_ID_COLUMNS, "left").fillna(
        0, ["transaction_count", "session_revenue_usd"]
    )


def fct_sessions(
    summaries: DataFrame,
    governed_orders: DataFrame,
    rules: Sequence[ChannelRule] = STANDARD_RULES,
) -> DataFrame:
    """Build the session fact table from the outputs of `summarize_sessions` and `govern_orders` on the same events.

    An order that is resent in a later session is attributed to the first session, so the later one has a
    purchase event but no order or revenue.
    """
    return session_order_totals(
        enrich_sessions(summaries, rules), governed_orders
    ).selectExpr(
        *ROLLUP_COLUMNS,
        "transaction_count",
        "session_revenue_usd",
        "user_type",
        *_get_first_touch_columns(summaries),
        "acquisition_channel",
    )
