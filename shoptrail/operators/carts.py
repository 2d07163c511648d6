"""Cart abandonment and recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when

from shoptrail.functions.times import HOUR, MINUTE, micros_between
from shoptrail.operators.skew import as_of_join

ABANDONED_AFTER_MINUTES = 60


def cart_recovery(
    sessions: DataFrame, orders: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Return each session with a cart but no purchase, plus the user's next order if placed within `within_hours`."""
    abandoned = sessions.filter("has_add_to_cart = 1 AND has_purchase = 0").select(
        "session_key", "user_pseudo_id", "session_end_ts"
    )
    user_orders = orders.select(
        "user_pseudo_id", "order_ts", "order_key", "order_revenue_usd"
    )
    with_next_order = as_of_join(
        abandoned,
        user_orders,
        "user_pseudo_id",
        "session_end_ts",
        "order_ts",
        forward=True,
        inclusive=False,
    )
    micros_to_order = micros_between("session_end_ts", "match.order_ts")

    def if_recovered(value: Column) -> Column:
        return when(micros_to_order <= within_hours * HOUR, value)

    return with_next_order.select(
        *abandoned.columns,
        if_recovered(col("match.order_key")).alias("order_key"),
        if_recovered(col("match.order_revenue_usd")).alias("order_revenue_usd"),
        if_recovered(micros_to_order / HOUR).alias("hours_to_order"),
    )


def abandoned_carts(
    carts: DataFrame,
    purchases: DataFrame,
    now: Column,
    after_minutes: int = ABANDONED_AFTER_MINUTES,
) -> DataFrame:
    """Return the carts that timed out before `now` without a purchase by the same user in any session.

    `carts` has one row per session with `user_pseudo_id` and `last_cart_ts`, and `purchases` has
    `user_pseudo_id` and `purchase_ts`. The result adds `due_ts`, the time at which the cart timed out.
    """
    due_ts = timestamp_micros(unix_micros("last_cart_ts") + after_minutes * MINUTE)
    expired = carts.withColumn("due_ts", due_ts).filter(col("due_ts") < now)
    with_next_purchase = as_of_join(
        expired,
        purchases,
        "user_pseudo_id",
        "last_cart_ts",
        "purchase_ts",
        forward=True,
    )
    return with_next_purchase.filter(
        "match IS NULL OR match.purchase_ts > due_ts"
    ).drop("match")
