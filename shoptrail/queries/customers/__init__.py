"""Queries for purchasers, cohorts, RFM scores and cross-browser identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import customers, identity
from shoptrail.queries.inputs import shop, stored
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def mart_customer_summary(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each purchaser's first, second and last purchase, revenue and segment."""
    return stored("mart_customer_summary", spark, data_dir, window, warehouse)


def mart_purchase_cohorts(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write retention, orders and revenue by cohort month and months since first purchase."""
    return stored("mart_purchase_cohorts", spark, data_dir, window, warehouse)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return orders, revenue and time to second purchase for one-time, repeat and loyal purchasers."""
    return shop(spark, data_dir, window, warehouse).customer_segments


def repeat_purchase_curve(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return how many purchasers reorder within each number of days, accounting for censoring at the window end."""
    return customers.repeat_purchase_curve(
        shop(spark, data_dir, window, warehouse).mart_customer_summary, window.end
    )


def approx_customer_quantiles(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return approximate percentiles of revenue and time to second purchase, per segment and overall."""
    return customers.approx_customer_quantiles(
        shop(spark, data_dir, window, warehouse).mart_customer_summary
    )


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score each purchaser from 1 to 5 on recency, frequency and monetary value, as of the day after the window."""
    return customers.rfm_scores(
        shop(spark, data_dir, window, warehouse).mart_customer_summary, window.day_after
    )


def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each browser to a customer by transitively linking consented sign-ins."""
    return identity.stitch_identities(read_input(spark, data_dir, "sign_ins"))


def stitched_customer_segments(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recompute the repeat purchase segments per stitched customer, capturing repeat purchases across browser IDs."""
    orders = shop(spark, data_dir, window, warehouse).governed_orders
    return identity.stitched_customer_segments(
        orders, stitch_identities(spark, data_dir)
    )
