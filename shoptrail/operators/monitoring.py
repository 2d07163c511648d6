"""Monitoring for tracking outages and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from shoptrail.functions.times import HOUR, parse_shard_date
from shoptrail.operators.funnels import PURCHASE_FUNNEL, FunnelStage
from shoptrail.operators.profiling import stage_event_counts
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def tracking_outage_days(
    raw_events: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
    stages: Sequence[FunnelStage] = PURCHASE_FUNNEL,
    baseline_days: int = 7,
    outage_ratio: float = 0.25,
) -> DataFrame:
    """Flag each day and funnel event whose count is below `outage_ratio` times its trailing average.

    Days with no events are included, since they are the most severe outages.
    """
    event_names = [stage.event_name for stage in stages]
    counts = (
        raw_events.filter(window.contains_shard() & col("event_name").isin(event_names))
        .groupBy("event_date", "event_name")
        .agg(count("*").alias("event_count"))
        .withColumn("event_date", parse_shard_date("event_date"))
    )
    calendar = raw_events.sparkSession.range(1).select(
        explode(window.calendar()).alias("event_date")
    )
    daily_counts = (
        calendar.withColumn("event_name", explode(lit(event_names)))
        .join(counts, ["event_date", "event_name"], "left")
        .fillna(0, ["event_count"])
    )
    baseline_window = (
        Window.partitionBy("event_name")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    return daily_counts.withColumn(
        "baseline_events", avg("event_count").over(baseline_window)
    ).withColumn(
        "is_outage", col("event_count") < outage_ratio * zeroifnull("baseline_events")
    )


def delivery_freshness(
    raw_events: DataFrame,
    late_events: DataFrame,
    overdue_hours: int = 72,
    alert_percent: float = 1,
) -> DataFrame:
    """Summarize late arrivals per event date, flagging dates where more than `alert_percent` of all rows are overdue."""
    delay = unix_micros("delivered_at") - col("event_timestamp")
    all_events = raw_events.selectExpr("event_date", "false AS is_late").unionByName(
        late_events.select(
            "event_date",
            lit(True).alias("is_late"),
            "delivered_at",
            delay.alias("delay"),
        ),
        allowMissingColumns=True,
    )
    total_count = count("*")
    late_count = count_if("is_late")
    overdue_count = count_if(col("delay") > overdue_hours * HOUR)
    return (
        all_events.groupBy(parse_shard_date("event_date").alias("event_date"))
        .agg(
            (total_count - late_count).alias("on_time_rows"),
            late_count.alias("late_rows"),
            (late_count / total_count).alias("late_share"),
            overdue_count.alias("overdue_rows"),
            (F.max("delay") / HOUR).alias("max_delay_hours"),
            F.max("delivered_at").alias("last_delivered_at"),
            (100 * overdue_count > alert_percent * total_count).alias("needs_alert"),
        )
        .filter("event_date IS NOT NULL")
    )


def hourly_funnel(raw_events: DataFrame) -> DataFrame:
    """Count funnel events and zero-revenue purchases per UTC hour. Also supports streaming DataFrames."""
    hour_start = timestamp_micros(
        col("event_timestamp") - pmod("event_timestamp", lit(HOUR))
    )
    is_zero_revenue_purchase = expr(
        "event_name = 'purchase' AND zeroifnull(ecommerce.purchase_revenue_in_usd) = 0"
    )
    return raw_events.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("event_count"),
        *stage_event_counts(),
        count_if(is_zero_revenue_purchase).alias("zero_revenue_purchase_events"),
    )
