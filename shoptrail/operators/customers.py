"""Customer analytics: purchase history, repeat segments, monthly cohorts and RFM scores.

"First" and "repeat" refer only to purchases observed in the reporting window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lit,
    months_between,
    percentile_approx,
    product,
    when,
)

from shoptrail.functions.measures import total
from shoptrail.functions.times import month_start
from shoptrail.operators.skew import add_running_aggregates
from shoptrail.sources.scratch import materialize

TOP_SCORE = 5


def customer_segment(order_count: Column) -> Column:
    return (
        when(order_count >= 4, "Loyal Purchaser (4+)")
        .when(order_count >= 2, "Repeat Purchaser (2-3)")
        .otherwise("One-time Purchaser")
    )


def median_days_to_second_purchase() -> Column:
    """Return the exact lower median of the days to a second purchase.

    The aggregation buffer holds one count per distinct value, so at most one per day of the reporting window.
    """
    median = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY days_to_second_observed_purchase)"
    )
    return median.cast("long").alias("median_days_to_second_observed_purchase")


def mart_customer_summary(orders: DataFrame) -> DataFrame:
    """Aggregate sequenced orders to one row per purchaser. The average order value excludes null revenue."""
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    order_count = count("*")
    second_date = F.max(when(col("order_number_observed") == 2, col("order_date")))
    return orders.groupBy("user_pseudo_id").agg(
        first_date.alias("first_observed_purchase_date"),
        last_date.alias("last_observed_purchase_date"),
        order_count.alias("transaction_count"),
        total("order_revenue_usd").alias("observed_revenue_usd"),
        avg("order_revenue_usd").alias("average_order_value_usd"),
        second_date.alias("second_observed_purchase_date"),
        count_distinct(month_start("order_date")).alias("active_purchase_months"),
        (order_count > 1).alias("is_repeat_purchaser"),
        datediff(second_date, first_date)
        .cast("long")
        .alias("days_to_second_observed_purchase"),
        datediff(last_date, first_date)
        .cast("long")
        .alias("observed_customer_span_days"),
        customer_segment(order_count).alias("customer_segment"),
    )


def mart_purchase_cohorts(orders: DataFrame) -> DataFrame:
    """Compute retention, orders and revenue by cohort (month of first purchase) and purchase month."""
    user_months = orders.groupBy(
        "user_pseudo_id", month_start("order_date").alias("purchase_month")
    ).agg(
        count("*").alias("transactions"),
        total("order_revenue_usd").alias("revenue_usd"),
    )
    # Both windows have at most one row per month in each partition.
    cohort_month = F.min("purchase_month").over(Window.partitionBy("user_pseudo_id"))
    cohort_activity = (
        user_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "purchase_month")
        .agg(
            months_between("purchase_month", "cohort_month")
            .cast("long")
            .alias("months_since_first_purchase"),
            count("*").alias("active_purchasers"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_purchasers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {
            "cohort_purchasers": cohort_size,
            "observed_purchaser_retention_rate": col("active_purchasers") / cohort_size,
            "revenue_per_active_purchaser_usd": col("revenue_usd")
            / col("active_purchasers"),
        }
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Summarize one-time, repeat and loyal purchasers, sorted by descending revenue."""
    return (
        customers.groupBy("customer_segment")
        .agg(
            count("*").alias("purchasers"),
            F.sum("transaction_count").alias("transactions"),
            F.sum("observed_revenue_usd").alias("observed_revenue_usd"),
            avg("average_order_value_usd").alias(
                "unweighted_customer_average_order_value_usd"
            ),
            median_days_to_second_purchase(),
        )
        .orderBy(desc("observed_revenue_usd"), "customer_segment")
    )


def repeat_purchase_curve(customers: DataFrame, end_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative repeat rate by days since first purchase.

    A naive repeat rate is biased low, because recent first-time purchasers have had little time to return.
    Purchasers without a second order are therefore right-censored at `end_date`.
    """
    observed_days = datediff(lit(end_date), "first_observed_purchase_date")
    duration = coalesce("days_to_second_observed_purchase", observed_days).alias(
        "days_since_first_purchase"
    )
    daily_counts = customers.groupBy(duration).agg(
        count("*").alias("leaving"),
        count_if("is_repeat_purchaser").alias("second_purchases"),
    )
    # The windows are unpartitioned, but their input has at most one row per day.
    day_window = Window.orderBy("days_since_first_purchase")
    at_risk = F.sum("leaving").over(
        day_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival = product(1 - col("second_purchases") / col("waiting_purchasers")).over(
        day_window
    )
    return daily_counts.withColumn("waiting_purchasers", at_risk).select(
        "days_since_first_purchase",
        "waiting_purchasers",
        "second_purchases",
        (1 - survival).alias("repeat_rate"),
    )


def approx_customer_quantiles(
    customers: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of revenue and days to a second purchase, per segment and for 'All'.

    Uses a bounded-size sketch. Each result is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    metrics = ["days_to_second_observed_purchase", "observed_revenue_usd"]
    metric_values = (
        customers.withColumn(
            "customer_segment", explode(array("customer_segment", lit("All")))
        )
        .unpivot("customer_segment", metrics, "metric", "value")
        .filter("value IS NOT NULL")
    )
    quantiles = metric_values.groupBy("customer_segment", "metric").agg(
        lit(list(percentiles)).cast("array<long>").alias("percent_point"),
        count("*").alias("value_count"),
        percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("approx_value"),
    )
    quantile_rows = inline(arrays_zip("percent_point", "approx_value"))
    return quantiles.select(
        "customer_segment", "metric", "value_count", quantile_rows
    ).select(*quantiles.columns)


def rfm_measures(customers: DataFrame, as_of: date) -> DataFrame:
    """Return each purchaser's recency (days since the last order), frequency (orders) and monetary value (revenue)."""
    return customers.select(
        "user_pseudo_id",
        datediff(lit(as_of), "last_observed_purchase_date")
        .cast("long")
        .alias("recency_days"),
        col("transaction_count").alias("frequency"),
        col("observed_revenue_usd").alias("monetary_usd"),
    )


def rfm_scores(customers: DataFrame, as_of: date) -> DataFrame:
    """Score each purchaser from 1 to 5 on each RFM measure, by the exact share of purchasers who rank strictly lower.

    Only distinct values are ranked, which yields the lower bound of each score. Purchasers are then compared with
    these few thresholds, avoiding a global sort.
    """
    purchasers = materialize(rfm_measures(customers, as_of))
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": F.round("monetary_usd", 2),
    }
    grouped = (
        purchasers.withColumns(score_inputs)
        .unpivot([], list(score_inputs), "name", "merit")
        .groupBy("name", "merit")
    )
    ranked = add_running_aggregates(
        grouped.count(), ["name"], ["merit"], sums={"worse": col("count")}
    )
    score = expr(f"1 + {TOP_SCORE} * worse div {max(purchasers.count(), 1)}").alias(
        "score"
    )
    thresholds = (
        ranked.groupBy("name", score).agg(F.min("merit").alias("begins")).collect()
    )

    def compute_score(name: str) -> Column:
        candidates = (
            when(score_inputs[name] >= row.begins, row.score)
            for row in thresholds
            if row.name == name
        )
        return array_max(array(lit(1), *candidates)).cast("long")

    return purchasers.withColumns({name: compute_score(name) for name in score_inputs})
