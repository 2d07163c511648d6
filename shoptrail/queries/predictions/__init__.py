"""Model queries, each reported with a baseline comparison or cluster profiles."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import clusters, forecast, propensity
from shoptrail.operators.customers import rfm_measures
from shoptrail.plans.report import report
from shoptrail.queries.inputs import shop
from shoptrail.sources import scratch
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow

logger = logging.getLogger(__name__)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a purchase propensity model on each session's first minute, and score the window's last month."""
    events = shop(spark, data_dir, window, warehouse).stg_events
    warehouse = warehouse or Warehouse.temporary(spark)
    examples = scratch.materialize(propensity.build_examples(events))
    training, holdout = propensity.split_examples(
        examples, holdout_start=window.end.replace(day=1)
    )
    model = propensity.PropensityModel.fit(training)
    model_path = f"{warehouse.location}/propensity_model.json"
    model.save(spark, model_path)
    logger.info("stored the propensity model in %s", model_path)
    scored = scratch.materialize(
        model.score(holdout).select(
            "session_key", "has_purchase", "purchase_probability"
        )
    )
    report(
        warehouse,
        {
            "propensity_holdout_quality": propensity.evaluate_holdout(
                scored, model.base_rate
            )
        },
    )
    return scored


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Group purchasers into four clusters by recency, frequency and monetary value (RFM)."""
    customers = shop(spark, data_dir, window, warehouse).mart_customer_summary
    clustered = clusters.rfm_clusters(rfm_measures(customers, window.day_after))
    report(
        warehouse or Warehouse.temporary(spark),
        {"rfm_cluster_profiles": clusters.cluster_profiles(clustered)},
    )
    return clustered


def daily_forecast(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast each channel's sessions and revenue for the window's last two weeks from the preceding days."""
    sessions = shop(spark, data_dir, window, warehouse).slim_sessions
    forecasts = scratch.materialize(forecast.daily_forecast(sessions, window))
    report(
        warehouse or Warehouse.temporary(spark),
        {"forecast_holdout_errors": forecast.forecast_errors(forecasts)},
    )
    return forecasts.drop("baseline_sessions", "baseline_revenue_usd")
