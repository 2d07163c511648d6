"""Active user counts over rolling windows, and remarketing audiences.

Daily distinct user counts are not additive, but their HyperLogLog sketches can be merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    xxhash64,
)

from shoptrail.functions.text import null_if_not_set, normalize_whitespace
from shoptrail.operators.skew import add_running_aggregates

ALL_CHANNELS = "All"

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Compute the session count and a HyperLogLog sketch of users per day and channel."""
    # Hash the user id first: the sketch ignores empty strings, which are valid ids.
    user_sketch = hll_sketch_agg(xxhash64("user_pseudo_id"), SKETCH_PRECISION)
    return sessions.groupBy("session_date", "acquisition_channel").agg(
        count("*").alias("sessions"), user_sketch.alias("user_sketch")
    )


def approx_distinct_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute sessions and approximate distinct users in each day's trailing windows, per channel and overall."""
    channels = explode(array("acquisition_channel", lit(ALL_CHANNELS)))
    daily_totals = (
        sketches.withColumn("acquisition_channel", channels)
        .groupBy("session_date", "acquisition_channel")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_union_agg("user_sketch").alias("user_sketch"),
        )
    )
    channel_window = Window.partitionBy("acquisition_channel").orderBy(
        unix_date("session_date")
    )

    def build_rolling_metrics(num_days: int) -> Column:
        frame = channel_window.rangeBetween(1 - num_days, 0)
        return struct(
            lit(num_days).cast("long").alias("window_days"),
            F.sum("sessions").over(frame).alias("sessions"),
            hll_sketch_estimate(hll_union_agg("user_sketch").over(frame)).alias(
                "approx_users"
            ),
        )

    rolling_metrics = daily_totals.withColumn(
        "periods", array(*map(build_rolling_metrics, window_days))
    )
    return rolling_metrics.select(
        "session_date", "acquisition_channel", inline("periods")
    )


def remarketing_audiences(governed_items: DataFrame) -> DataFrame:
    """Assign the first matching audience, its timestamp and a recency rank per user and normalized item name.

    The precedence is `saved_cart` (added and not since removed or purchased), `buy_again`, then `recently_viewed`.
    """
    actions = ("view_item", "add_to_cart", "remove_from_cart", "purchase")
    latest_actions = (
        governed_items.filter(
            col("event_name").isin(*actions) & isnotnull("user_pseudo_id")
        )
        .groupBy("user_pseudo_id", normalize_whitespace("item_name").alias("item_name"))
        .agg(
            *(
                expr(f"max(if(event_name = '{action}', event_ts, NULL)) AS {action}")
                for action in actions
            )
        )
        .filter(null_if_not_set("item_name").isNotNull())
    )
    audience_sql = """CASE
        WHEN add_to_cart IS NOT NULL AND (greatest(remove_from_cart, purchase) >= add_to_cart) IS NOT TRUE
            THEN struct('saved_cart' AS audience, add_to_cart AS last_ts)
        WHEN purchase IS NOT NULL THEN struct('buy_again' AS audience, purchase AS last_ts)
        WHEN view_item IS NOT NULL THEN struct('recently_viewed' AS audience, view_item AS last_ts)
    END"""
    members = latest_actions.withColumn("choice", expr(audience_sql)).filter(
        "choice IS NOT NULL"
    )
    members = members.selectExpr(
        "user_pseudo_id", "item_name", "choice.*", "-unix_micros(choice.last_ts) AS age"
    )
    ranked = add_running_aggregates(
        members,
        ["user_pseudo_id", "audience"],
        ["age", "item_name"],
        sums={"newer": lit(1)},
    )
    return ranked.withColumn("recency_rank", col("newer") + 1).drop("age", "newer")
