"""The order fact table. Browsers can send duplicate purchase events, sometimes with different amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from shoptrail.functions.keys import order_key, order_key_source
from shoptrail.operators.sessions import FIRST_TOUCH_COLUMNS
from shoptrail.operators.skew import salted_join, add_running_aggregates
from shoptrail.operators.staging import filter_session_events

_AMOUNT_COLUMNS = ("order_revenue_usd", "item_quantity", "unique_items")

SEQUENCE_COLUMNS = (
    "order_number_observed",
    "previous_order_date",
    "days_since_previous_order",
)
SESSION_ATTRIBUTES = ("acquisition_channel", *FIRST_TOUCH_COLUMNS, "user_type")


def merge_orders(versions: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Deduplicate by `order_key`, keeping the earliest version's attributes and the maximum of each amount.

    Any `extra_aggregates` are added as columns. The result can be merged again, so orders from separate deliveries
    combine in the same way.
    """
    earliest = F.min(
        struct(
            "order_ts", "user_pseudo_id", "session_key", "order_date", "transaction_id"
        )
    )
    merged = versions.groupBy("order_key").agg(
        earliest.alias("earliest"),
        *(F.max(amount).alias(amount) for amount in _AMOUNT_COLUMNS),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    return merged.selectExpr("*", "earliest.*").select(
        "order_key",
        order_key_source().alias("order_key_source"),
        "transaction_id",
        "order_ts",
        "order_date",
        "user_pseudo_id",
        "session_key",
        *_AMOUNT_COLUMNS,
        *extra_aggregates,
    )


def govern_orders(events: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Deduplicate the staged purchase events that have a session into one row per order, using `merge_orders`."""
    purchases = filter_session_events(events.filter("event_name = 'purchase'"))
    versions = purchases.withColumn("order_key", order_key()).withColumnsRenamed(
        {
            "event_ts": "order_ts",
            "event_date": "order_date",
            "purchase_revenue_usd": "order_revenue_usd",
            "total_item_quantity": "item_quantity",
        }
    )
    return merge_orders(versions, **extra_aggregates)


def with_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each user's orders chronologically, and add the previous order's date and the days since it."""
    sequenced = add_running_aggregates(
        orders,
        ["user_pseudo_id"],
        ["order_ts", "order_key"],
        sums={"earlier_orders": lit(1)},
        latest={"previous_order_date": col("order_date")},
    )
    return sequenced.selectExpr(
        *orders.columns,
        "earlier_orders + 1 AS order_number_observed",
        "previous_order_date",
        "bigint(datediff(order_date, previous_order_date)) AS days_since_previous_order",
    )


def fct_orders(
    orders: DataFrame,
    sessions: DataFrame,
    attributes: Sequence[str] = SESSION_ATTRIBUTES,
) -> DataFrame:
    """Enrich the output of `with_order_sequence` with the session's traffic source, device, location and user type."""
    purchase_sessions = sessions.filter("has_purchase = 1").selectExpr(
        "session_key", *attributes
    )
    return salted_join(orders, purchase_sessions, ["session_key"], "left").selectExpr(
        *orders.columns, *attributes
    )
