"""Forecast daily sessions and revenue per acquisition channel.

Most channels have too little traffic to estimate their own weekly seasonality, so each forecast is a product of
pooled estimates: the shop's recent level, the shop's day-of-week seasonality, and the channel's longer-term sessions
or revenue per shop session. After the initial aggregation, all steps operate on one row per channel and day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    weekday,
    when,
)

from shoptrail.operators.performance import session_kpis
from shoptrail.window import DEFAULT_WINDOW, DateWindow

# Exponential decay half-lives, measured in shop-wide sessions. A high-traffic shop has less daily noise and
# tracks its most recent days, while a low-traffic shop averages over weeks.
LEVEL_HALF_LIFE = 700
SHARE_HALF_LIFE = 10_000
MIN_HALF_LIFE_DAYS = 3


def _daily_series(sessions: DataFrame, window: DateWindow) -> DataFrame:
    """Return sessions and revenue per channel for every day in the window, filling missing days with 0."""
    daily_kpis = session_kpis(
        sessions, ["acquisition_channel", "session_date"], ["sessions", "revenue_usd"]
    )
    kpis_by_day = map_from_entries(
        collect_list(struct("session_date", struct("sessions", "revenue_usd")))
    )
    return (
        daily_kpis.groupBy("acquisition_channel")
        .agg(kpis_by_day.alias("by_day"))
        .withColumn("day", explode(window.calendar()))
        .selectExpr(
            "acquisition_channel",
            "day",
            "zeroifnull(by_day[day].sessions) AS sessions",
            "zeroifnull(by_day[day].revenue_usd) AS revenue_usd",
        )
    )


def daily_forecast(
    sessions: DataFrame, window: DateWindow = DEFAULT_WINDOW, horizon_days: int = 14
) -> DataFrame:
    """Forecast the window's last `horizon_days` from the preceding days, alongside actual and baseline values.

    The baseline is seasonal naive: it repeats the last week of training data. To forecast future dates, extend
    the window past the end of the data; the actual values are then 0.
    """
    last_training_day = window.end - timedelta(days=horizon_days)
    if horizon_days < 1 or last_training_day < window.start + timedelta(days=6):
        raise ValueError(
            "the window must hold a week of training before a horizon of at least a day"
        )
    age_days = datediff(lit(last_training_day), "day")
    global_window = Window.partitionBy()
    channel_window = Window.partitionBy("acquisition_channel")
    weekday_window = Window.partitionBy(weekday("day"))
    channel_weekday_window = Window.partitionBy("acquisition_channel", weekday("day"))

    def decayed_sum(value: Column, half_life: int) -> Column:
        half_life_days = greatest(
            try_divide(lit(half_life), "daily_sessions"), lit(MIN_HALF_LIFE_DAYS)
        )
        return F.sum(when(age_days >= 0, value * F.pow(0.5, age_days / half_life_days)))

    session_count = col("sessions")
    revenue = col("revenue_usd")
    seasonality = col("rhythm")
    training_mean = avg(when(age_days >= 0, session_count))
    series = _daily_series(sessions, window).withColumns(
        {
            "rhythm": try_divide(
                training_mean.over(weekday_window), training_mean.over(global_window)
            ),
            "daily_sessions": training_mean.over(global_window)
            * count("*").over(global_window)
            / len(window.days()),
            "is_known": training_mean.over(channel_window) > 0,
        }
    )
    level = try_divide(
        decayed_sum(session_count, LEVEL_HALF_LIFE).over(global_window),
        decayed_sum(seasonality, LEVEL_HALF_LIFE).over(channel_window),
    )

    def forecast(value: Column) -> Column:
        per_shop_session = try_divide(
            decayed_sum(value, SHARE_HALF_LIFE).over(channel_window),
            decayed_sum(session_count, SHARE_HALF_LIFE).over(global_window),
        )
        return greatest(level * seasonality * per_shop_session, lit(0.0))

    def baseline(value: Column) -> Column:
        return F.max(when(age_days.between(0, 6), value)).over(channel_weekday_window)

    return (
        series.select(
            "acquisition_channel",
            col("day").alias("forecast_date"),
            session_count.alias("actual_sessions"),
            revenue.alias("actual_revenue_usd"),
            forecast(session_count).alias("forecast_sessions"),
            forecast(revenue).alias("forecast_revenue_usd"),
            baseline(session_count).alias("baseline_sessions"),
            baseline(revenue).alias("baseline_revenue_usd"),
            "is_known",
        )
        .filter(col("is_known") & (col("forecast_date") > last_training_day))
        .drop("is_known")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute errors (MAE) of `daily_forecast` and its baseline."""
    return forecasts.selectExpr(
        *(
            f"avg(abs({method}_{metric} - actual_{metric})) AS {method}_{metric}_error"
            for metric in ("sessions", "revenue_usd")
            for method in ("forecast", "baseline")
        )
    )
