"""Conversion rate differences between groups, with Wald, cluster-robust and bootstrap confidence intervals."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    expr,
    inline,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    stddev,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.functions.intervals import Z_95, interval, unpooled_standard_error
from shoptrail.functions.measures import total
from shoptrail.functions.params import ParamSpec, string_param
from shoptrail.functions.times import HOUR, micros_between
from shoptrail.operators.skew import salted_join
from shoptrail.sources.scratch import materialize


@dataclass(frozen=True)
class Comparison:
    """Compares sessions where `column` equals `a` with those where it equals `b`. `scope` is an interpretation note."""

    name: str
    column: str
    a: str
    b: str
    scope: str = "Describes the two groups; it is not a causal effect"


STANDARD_COMPARISONS = (
    Comparison(
        "Returning vs New Sessions",
        "user_type",
        "Returning Session",
        "New Session",
        "Shoppers choose whether to return, so the gap is not a causal effect of returning",
    ),
    Comparison(
        "Referral vs Paid Search",
        "acquisition_channel",
        "Referral",
        "Paid Search",
        "Channels reach different shoppers at different cost, so the gap is not a causal effect of the channel",
    ),
)

INTERVAL_CAVEAT = "Sessions are taken as independent; repeated sessions of a user can make the interval too narrow"

EXPERIMENT_PARAMS: ParamSpec = {
    "experiment_id": string_param,
    "variant_id": string_param,
}

_COUNT_COLUMNS = (
    "sessions_a",
    "purchase_sessions_a",
    "sessions_b",
    "purchase_sessions_b",
)


def _comparison_counts(
    sessions: DataFrame, comparisons: Sequence[Comparison], *group_by: str
) -> DataFrame:
    """Count sessions and purchase sessions for both groups of every comparison in a single pass."""
    memberships = (
        struct(
            lit(comparison.name).alias("comparison_name"),
            (col(comparison.column) == comparison.a).alias("in_a"),
            (col(comparison.column) == comparison.b).alias("in_b"),
        )
        for comparison in comparisons
    )
    conditions = (
        "in_a",
        "in_a AND has_purchase = 1",
        "in_b",
        "in_b AND has_purchase = 1",
    )
    return (
        sessions.select(*group_by, "has_purchase", inline(array(*memberships)))
        .where("in_a OR in_b")
        .groupBy("comparison_name", *group_by)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            )
        )
    )


def _user_count_histogram(
    sessions: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    """Count the `users` with each combination of the four count columns.

    Users with equal counts are interchangeable, and nearly all have only a few sessions, so the histogram
    stays small regardless of the number of users.
    """
    per_user = _comparison_counts(sessions, comparisons, "user_pseudo_id")
    return per_user.groupBy("comparison_name", *_COUNT_COLUMNS).agg(
        count("*").alias("users")
    )


def _weighted_counts(weight_column: str) -> list[Column]:
    return [expr(f"sum({weight_column} * {name}) AS {name}") for name in _COUNT_COLUMNS]


def with_estimates(counts: DataFrame) -> DataFrame:
    """Add conversion rates with their difference, ratio and standard error. Rows with an empty group are dropped."""
    size_a = col("sessions_a")
    size_b = col("sessions_b")
    rate_a = try_divide("purchase_sessions_a", size_a)
    rate_b = try_divide("purchase_sessions_b", size_b)
    return counts.where("sessions_a > 0 AND sessions_b > 0").withColumns(
        {
            "conversion_rate_a": rate_a,
            "conversion_rate_b": rate_b,
            "absolute_conversion_difference": rate_a - rate_b,
            "relative_conversion_ratio": try_divide(rate_a, rate_b),
            "unpooled_standard_error": unpooled_standard_error(
                rate_a, size_a, rate_b, size_b
            ),
        }
    )


def mart_conversion_comparisons(
    sessions: DataFrame,
    comparisons: Sequence[Comparison] = STANDARD_COMPARISONS,
    z: float = Z_95,
) -> DataFrame:
    """Compute each comparison's session conversion difference, with a confidence interval of `z` standard errors."""

    def lookup_label(field: str) -> Column:
        map_entries = (
            text
            for comparison in comparisons
            for text in (comparison.name, getattr(comparison, field))
        )
        return create_map(*map(lit, map_entries))[col("comparison_name")]

    labeled_counts = _comparison_counts(sessions, comparisons).select(
        "comparison_name",
        lookup_label("a").alias("population_a"),
        lookup_label("b").alias("population_b"),
        *_COUNT_COLUMNS,
        lit("Session").alias("unit_of_analysis"),
        lookup_label("scope").alias("interpretation_scope"),
    )
    lower, upper = interval(
        col("absolute_conversion_difference"), col("unpooled_standard_error"), z
    )
    return with_estimates(labeled_counts).withColumns(
        {
            "lower_95_ci_absolute_difference": lower,
            "upper_95_ci_absolute_difference": upper,
            "confidence_interval_caveat": lit(INTERVAL_CAVEAT),
        }
    )


def clustered_conversion_comparisons(
    sessions: DataFrame, comparisons: Sequence[Comparison] = STANDARD_COMPARISONS
) -> DataFrame:
    """Compute conversion differences with cluster-robust confidence intervals, clustered by user."""
    comparison_window = Window.partitionBy("comparison_name")

    def compute_influence(group: str) -> Column:
        user_sessions = col(f"sessions_{group}")
        user_purchases = col(f"purchase_sessions_{group}")
        group_size = F.sum(col("users") * user_sessions).over(comparison_window)
        rate = try_divide(
            F.sum(col("users") * user_purchases).over(comparison_window), group_size
        )
        return try_divide(user_purchases - rate * user_sessions, group_size)

    totals = (
        _user_count_histogram(sessions, comparisons)
        .withColumn("influence", compute_influence("a") - compute_influence("b"))
        .groupBy("comparison_name")
        .agg(
            *_weighted_counts("users"),
            expr("sum(users * influence * influence) AS squares"),
            F.sum("users").alias("users"),
        )
    )
    standard_error = expr("sqrt(try_divide(users, users - 1) * squares)")
    lower, upper = interval(col("absolute_conversion_difference"), standard_error)
    return with_estimates(totals).select(
        "comparison_name",
        "users",
        "absolute_conversion_difference",
        "unpooled_standard_error",
        standard_error.alias("clustered_standard_error"),
        lower.alias("lower_95"),
        upper.alias("upper_95"),
    )


def bootstrap_conversion_intervals(
    sessions: DataFrame,
    comparisons: Sequence[Comparison] = STANDARD_COMPARISONS,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute conversion differences with percentile intervals from a user-level Poisson bootstrap.

    Each user gets a Poisson(1) weight. The weights of n interchangeable users sum to a single
    Poisson(n) draw, so resampling has no per-user cost.
    """

    @pandas_udf("array<long>")
    def sample_weights(user_counts: pd.Series, row_seeds: pd.Series) -> pd.Series:
        generators = (np.random.default_rng(int(value) % 2**64) for value in row_seeds)
        return pd.Series(
            [
                generator.poisson(n, resamples)
                for generator, n in zip(generators, user_counts)
            ]
        )

    row_seed = xxhash64(lit(seed), "comparison_name", *_COUNT_COLUMNS)
    # Resample 0 is the observed data.
    weights = concat(array("users"), sample_weights("users", row_seed))
    resampled = (
        _user_count_histogram(sessions, comparisons)
        .select("*", posexplode(weights).alias("resample", "weight"))
        .groupBy("comparison_name", "resample")
        .agg(*_weighted_counts("weight"), F.sum("weight").alias("users"))
    )
    is_observed = col("resample") == 0
    difference = col("absolute_conversion_difference")
    bootstrap_difference = when(~is_observed, difference)
    # Sort the fixed number of resamples so that floating-point results do not depend on row order.
    return (
        with_estimates(resampled)
        .repartition("comparison_name")
        .sortWithinPartitions("resample")
        .groupBy("comparison_name")
        .agg(
            F.max(when(is_observed, col("users"))).alias("users"),
            F.max(when(is_observed, difference)).alias(
                "absolute_conversion_difference"
            ),
            stddev(bootstrap_difference).alias("bootstrap_standard_error"),
            percentile(bootstrap_difference, 0.025).alias("lower_95"),
            percentile(bootstrap_difference, 0.975).alias("upper_95"),
        )
    )


def experiment_readout(
    events: DataFrame,
    orders: DataFrame,
    control: str = "control",
    conversion_hours: int = 168,
) -> DataFrame:
    """Compute, per experiment and variant, the share of users who order within `conversion_hours` of first exposure.

    Users are assigned to the variant of their first exposure. `events` must be staged with `EXPERIMENT_PARAMS`.
    """
    variant_keys = ["experiment_id", "variant_id"]
    assignments = materialize(
        events.where("event_name = 'experiment_impression'")
        .dropna(subset=["user_pseudo_id", *variant_keys])
        .groupBy("experiment_id", "user_pseudo_id")
        .agg(F.min(struct("event_ts", "variant_id")).alias("exposure"))
        .selectExpr(
            "experiment_id",
            "user_pseudo_id",
            "exposure.variant_id",
            "exposure.event_ts AS exposed_ts",
        )
    )
    user_orders = materialize(
        orders.select("user_pseudo_id", "order_ts", "order_revenue_usd")
    )
    conversions = (
        salted_join(user_orders, assignments, ["user_pseudo_id"])
        .where(
            micros_between("exposed_ts", "order_ts").between(0, conversion_hours * HOUR)
        )
        .groupBy(*variant_keys)
        .agg(
            count_distinct("user_pseudo_id").alias("converted_users"),
            total("order_revenue_usd").alias("revenue_usd"),
        )
    )
    variants = (
        assignments.groupBy(*variant_keys)
        .agg(count("*").alias("users"))
        .join(conversions, variant_keys, "left")
        .fillna(0, ["converted_users", "revenue_usd"])
        .withColumn("conversion_rate", col("converted_users") / col("users"))
    )
    rate = col("conversion_rate")
    users = col("users")
    is_control = col("variant_id") == control
    baseline = F.max(when(is_control, struct(rate, users))).over(
        Window.partitionBy("experiment_id")
    )
    with_baseline = variants.withColumn("baseline", when(~is_control, baseline))
    control_rate = col("baseline.conversion_rate")
    control_users = col("baseline.users")
    difference = rate - control_rate
    lower, upper = interval(
        difference, unpooled_standard_error(rate, users, control_rate, control_users)
    )
    estimates = {
        "difference_from_control": difference,
        "lower_95": lower,
        "upper_95": upper,
    }
    return with_baseline.withColumns(estimates).drop("baseline")
