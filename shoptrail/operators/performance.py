"""Traffic, conversion and revenue metrics from the session fact table: daily and weekly marts and analysis reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from shoptrail.functions.intervals import Z_95, interval, unpooled_standard_error
from shoptrail.functions.measures import (
    SESSION_RATES,
    relative_change,
    session_measure,
    session_rate,
)
from shoptrail.functions.times import week_start
from shoptrail.operators.customers import median_days_to_second_purchase
from shoptrail.operators.frames import combine_totals

DAILY_DIMENSIONS = (
    "session_date",
    "acquisition_channel",
    "acquisition_source",
    "acquisition_medium",
    "acquisition_campaign",
    "device_category",
    "country",
    "user_type",
)

_STAGE_SESSION_COLUMNS = (
    "product_view_sessions",
    "add_to_cart_sessions",
    "checkout_sessions",
    "purchase_sessions",
)

HEADLINE_KPIS = (
    "sessions",
    "users",
    "purchase_sessions",
    "transactions",
    "revenue_usd",
    "session_conversion_rate",
    "average_order_value_usd",
)


def session_kpis(
    sessions: DataFrame, group_cols: Sequence[str], kpis: Sequence[str]
) -> DataFrame:
    """Compute the named KPIs, grouped by session columns or by the derived `week_start`."""
    rates = [name for name in kpis if name in SESSION_RATES]
    measures = dict.fromkeys(
        measure for name in kpis for measure in SESSION_RATES.get(name, (name,))
    )
    if "week_start" in group_cols:
        sessions = sessions.withColumn("week_start", week_start("session_date"))
    totals = sessions.groupBy(*group_cols).agg(*map(session_measure, measures))
    return totals.select("*", *map(session_rate, rates)).selectExpr(*group_cols, *kpis)


def mart_daily_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate KPIs by `DAILY_DIMENSIONS`. Revenue is attributed to the session date."""
    kpis = (
        "sessions",
        "users",
        "engaged_sessions",
        *_STAGE_SESSION_COLUMNS,
        "abandoned_cart_sessions",
        "cart_and_purchase_sessions",
        "checkout_and_purchase_sessions",
        "transactions",
        "revenue_usd",
        "events",
        "page_views",
        "engagement_time_seconds",
        *SESSION_RATES,
    )
    return session_kpis(sessions, DAILY_DIMENSIONS, kpis)


def weekly_rollup(sessions: DataFrame) -> DataFrame:
    """Aggregate traffic, funnel and revenue KPIs for each week (starting Monday) that has sessions."""
    kpis = (
        "sessions",
        "users",
        *_STAGE_SESSION_COLUMNS,
        "transactions",
        "revenue_usd",
        "session_conversion_rate",
        "average_order_value_usd",
    )
    return session_kpis(sessions, ["week_start"], kpis)


def mart_weekly_executive(sessions: DataFrame) -> DataFrame:
    """Compare weekly totals with the previous week that has sessions, and add a four-week revenue moving average."""
    # An unpartitioned window is safe here because the input has only one row per week.
    by_week = Window.orderBy("week_start")
    revenue = col("revenue_usd")
    conversion = col("session_conversion_rate")
    previous_revenue = lag(revenue).over(by_week)
    previous_conversion = lag(conversion).over(by_week)
    return weekly_rollup(sessions).withColumns(
        {
            "previous_week_sessions": lag("sessions").over(by_week),
            "previous_week_revenue_usd": previous_revenue,
            "previous_week_conversion_rate": previous_conversion,
            "revenue_week_over_week_change": relative_change(revenue, previous_revenue),
            "conversion_week_over_week_point_change": conversion - previous_conversion,
            "revenue_four_week_moving_average": avg(revenue).over(
                by_week.rowsBetween(-3, 0)
            ),
        }
    )


def mart_executive_scorecard(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a single row of totals and rates across all sessions and purchasers."""
    measures = (
        "min_session_date",
        "max_session_date",
        "sessions",
        "users",
        *_STAGE_SESSION_COLUMNS,
        "abandoned_cart_sessions",
        "checkout_and_purchase_sessions",
        "transactions",
        "revenue_usd",
    )
    rates = (
        "product_view_rate",
        "add_to_cart_rate",
        "cart_abandonment_rate",
        "checkout_completion_rate",
        "session_conversion_rate",
        "average_order_value_usd",
    )
    purchaser_metrics = customers.agg(
        count("*").alias("purchasers"),
        count_if("is_repeat_purchaser").alias("repeat_purchasers"),
        median_days_to_second_purchase(),
    )
    return combine_totals(
        session_kpis(sessions, [], measures), purchaser_metrics
    ).select(
        "*",
        *map(session_rate, rates),
        try_divide("repeat_purchasers", "purchasers").alias(
            "observed_repeat_purchase_rate"
        ),
    )


def channel_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate KPIs by first-user acquisition channel, sorted by revenue descending."""
    channels = session_kpis(
        sessions, ["acquisition_channel"], (*HEADLINE_KPIS, "revenue_per_session_usd")
    )
    return channels.orderBy(desc("revenue_usd"), "acquisition_channel")


def device_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate KPIs by device category, sorted by session count descending."""
    kpis = (
        "sessions",
        "users",
        "product_view_sessions",
        "add_to_cart_sessions",
        "purchase_sessions",
        "revenue_usd",
        "add_to_cart_rate",
        "session_conversion_rate",
        "revenue_per_session_usd",
    )
    return session_kpis(sessions, ["device_category"], kpis).orderBy(
        desc("sessions"), "device_category"
    )


def user_type_performance(sessions: DataFrame) -> DataFrame:
    """Aggregate KPIs by user type (new or returning). A user can be counted in both groups."""
    return session_kpis(sessions, ["user_type"], HEADLINE_KPIS)


def weekly_trend(weekly: DataFrame, orders: DataFrame) -> DataFrame:
    """Return week-over-week metrics and the zero-revenue order rate for every week after the first.

    A high rate means that the week's revenue is understated. Orders are assigned to weeks by order date.
    """
    order_counts = orders.groupBy(week_start("order_date").alias("week_start")).agg(
        count("*").alias("governed_orders"),
        count_if(coalesce("order_revenue_usd", lit(0)) == 0).alias(
            "zero_revenue_orders"
        ),
    )
    weeks_with_previous = weekly.filter("previous_week_sessions IS NOT NULL")
    return weeks_with_previous.join(order_counts, "week_start", "left").select(
        "week_start",
        "sessions",
        "revenue_usd",
        "session_conversion_rate",
        "revenue_week_over_week_change",
        "conversion_week_over_week_point_change",
        "governed_orders",
        "zero_revenue_orders",
        try_divide("zero_revenue_orders", "governed_orders").alias(
            "zero_revenue_order_rate"
        ),
    )


def _previous_week_window(segment_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*segment_cols)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )


def traffic_up_conversion_down(
    sessions: DataFrame,
    segment_cols: Sequence[str] = ("acquisition_channel", "device_category"),
) -> DataFrame:
    """Find weeks where a segment's sessions rose and its conversion rate fell from the previous calendar week."""
    weekly_kpis = session_kpis(
        sessions, ["week_start", *segment_cols], ("sessions", "session_conversion_rate")
    )
    previous_week = _previous_week_window(segment_cols)
    return weekly_kpis.select(
        "week_start",
        *segment_cols,
        "sessions",
        F.max("sessions").over(previous_week).alias("previous_sessions"),
        "session_conversion_rate",
        F.max("session_conversion_rate")
        .over(previous_week)
        .alias("previous_conversion_rate"),
    ).filter(
        "sessions > previous_sessions AND session_conversion_rate < previous_conversion_rate"
    )


def weekly_conversion_alerts(
    sessions: DataFrame,
    segment_cols: Sequence[str] = ("acquisition_channel",),
    z: float = Z_95,
    min_outcomes: int = 5,
) -> DataFrame:
    """Test each segment's conversion rate for a statistically significant change from the previous calendar week.

    The confidence interval is only considered reliable if both weeks have at least `min_outcomes` converting
    and `min_outcomes` non-converting sessions.
    """
    weekly_kpis = session_kpis(
        sessions, ["week_start", *segment_cols], ("sessions", "purchase_sessions")
    )
    previous = F.max(struct("sessions", "purchase_sessions")).over(
        _previous_week_window(segment_cols)
    )
    n = col("sessions")
    conversions = col("purchase_sessions")
    prev_n = col("previous.sessions")
    prev_conversions = col("previous.purchase_sessions")
    rate = conversions / n
    prev_rate = prev_conversions / prev_n
    lower, upper = interval(
        rate - prev_rate, unpooled_standard_error(rate, n, prev_rate, prev_n), z
    )
    verdict = (
        when(
            least(
                conversions,
                n - conversions,
                prev_conversions,
                prev_n - prev_conversions,
            )
            < min_outcomes,
            "too_few",
        )
        .when(lower > 0, "rose")
        .when(upper < 0, "fell")
        .otherwise("steady")
    )
    alert_cols = {
        "conversion_change": rate - prev_rate,
        "lower_95": lower,
        "upper_95": upper,
        "verdict": verdict,
    }
    return (
        weekly_kpis.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .withColumns(alert_cols)
        .drop("previous")
    )
