"""Conversion comparisons and experiments."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import comparisons, staging
from shoptrail.queries.inputs import shop, stored
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def mart_conversion_comparisons(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the standard conversion comparisons, with their differences, ratios and 95% confidence intervals."""
    return stored("mart_conversion_comparisons", spark, data_dir, window, warehouse)


def clustered_conversion_comparisons(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the comparisons with confidence intervals clustered by user, since a user can have multiple sessions."""
    return comparisons.clustered_conversion_comparisons(
        shop(spark, data_dir, window, warehouse).slim_sessions
    )


def bootstrap_conversion_intervals(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the comparisons with confidence intervals from 1,000 user-level bootstrap resamples."""
    return comparisons.bootstrap_conversion_intervals(
        shop(spark, data_dir, window, warehouse).slim_sessions
    )


def experiment_readout(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return user conversion per experiment variant, and its difference from control with a confidence interval."""
    tables = shop(spark, data_dir, window)
    events = staging.stg_events(tables.raw, window, comparisons.EXPERIMENT_PARAMS)
    return comparisons.experiment_readout(events, tables.governed_orders)
