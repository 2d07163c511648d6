"""Tests that evaluate the fitted models on holdout data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail import DateWindow
from shoptrail.models import clusters, forecast, propensity
from shoptrail.models.propensity import PropensityModel
from shoptrail.queries import predictions
from shoptrail.queries.catalog import expand_sql_references, build_sql_statement
from shoptrail.queries.inputs import shop
from shoptrail.sources.scratch import materialize
from tests.builders import (
    DAY,
    HOUR,
    collect_by_key,
    event,
    make_df,
    timestamp_at,
    purchase,
    collect_rows,
    make_shop_tables,
)
from tests.compare import assert_same_rows, run_sql

CANDIDATE_SESSIONS_SQL = expand_sql_references("""
    SELECT session_key, has_purchase, session_date >= DATE '2021-01-01' AS held_out
    FROM $session_rollup AS session
    WHERE NOT EXISTS (
        FROM $stg_events AS event
        WHERE event.session_key = session.session_key AND event_name = 'purchase'
            AND event_ts < session_start_ts + INTERVAL 60 SECOND)
""")

RFM_SCHEMA = (
    "user_pseudo_id STRING, recency_days LONG, frequency LONG, monetary_usd DOUBLE"
)


def roc_area(scored_pdf: pd.DataFrame) -> float:
    positives, negatives = (
        scored_pdf.purchase_probability[scored_pdf.has_purchase == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_propensity_outperforms_base_rate_on_holdout_month(spark, large_shop_dir):
    candidates_pdf = run_sql(CANDIDATE_SESSIONS_SQL, large_shop_dir).to_pandas()
    base_rate = candidates_pdf.has_purchase[~candidates_pdf.held_out].mean()
    scored_pdf = (
        predictions.purchase_propensity(spark, large_shop_dir).toArrow().to_pandas()
    )
    assert roc_area(scored_pdf) >= 0.67
    squared_error = (scored_pdf.purchase_probability - scored_pdf.has_purchase) ** 2
    assert squared_error.mean() < ((base_rate - scored_pdf.has_purchase) ** 2).mean()


@pytest.mark.parametrize("data_dir", ["messy", "empty"], indirect=True)
def test_propensity_scores_every_holdout_candidate(skewed_spark, data_dir):
    scored = predictions.purchase_propensity(skewed_spark, data_dir).toArrow()
    expected = run_sql(
        f"SELECT session_key, has_purchase FROM ({CANDIDATE_SESSIONS_SQL}) WHERE held_out",
        data_dir,
    )
    assert_same_rows(scored.drop_columns("purchase_probability"), expected)
    assert all(
        0 <= probability <= 1
        for probability in collect_rows(scored, "purchase_probability")
    )


def test_features_exclude_events_at_or_after_prediction_time(spark):
    history_events = purchase("T1", at=-DAY, session=0), event(
        "add_to_cart", 60, session=0
    )
    opening_events = event(at=0), event("view_item", 59.999999)
    future_events = event("add_to_cart", 60), purchase("T2", at=60)
    examples_df = propensity.build_examples(
        make_shop_tables(
            spark, *history_events, *opening_events, *future_events
        ).stg_events
    )
    columns = (
        "has_purchase",
        "opening_product_view",
        "opening_cart",
        "past_purchase_sessions",
        "past_cart_sessions",
    )
    assert collect_by_key(examples_df, "session_key", *columns) == {
        "u1.1": (1, 1, 0, 1, 0)
    }


def test_features_are_point_in_time_correct(spark, messy_dir):
    tables = shop(spark, messy_dir).keep("stg_events")
    cutoff_ts = timestamp_at(28 * DAY + 12 * HOUR)
    eligible_sessions_df = tables.session_summaries.where(
        col("session_start_ts") <= cutoff_ts - timedelta(seconds=60)
    )
    non_feature_cols = ("session_date", "has_purchase")
    full_history_df, point_in_time_df = (
        propensity.build_examples(events_df)
        .join(eligible_sessions_df, "session_key", "left_semi")
        .drop(*non_feature_cols)
        for events_df in (
            tables.stg_events,
            tables.stg_events.where(col("event_ts") < cutoff_ts),
        )
    )
    assert not point_in_time_df.isEmpty()
    assert_same_rows(full_history_df, point_in_time_df)


def test_reloaded_model_gives_same_scores_and_roc_auc_is_exact(
    spark, messy_dir, tmp_path
):
    examples_df = materialize(
        propensity.build_examples(shop(spark, messy_dir).stg_events)
    )
    model = PropensityModel.fit(examples_df)
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    scored_df = PropensityModel.load(spark, path).score(examples_df)
    assert_same_rows(scored_df, model.score(examples_df))
    tied_scores_df = scored_df.withColumn(
        "purchase_probability", F.round("purchase_probability", 1)
    )
    (auc,) = collect_rows(
        propensity.evaluate_holdout(tied_scores_df, model.base_rate), "roc_area"
    )
    assert auc == pytest.approx(roc_area(tied_scores_df.toArrow().to_pandas()))


def test_rarest_category_affects_score_and_unseen_category_is_neutral(spark):
    def make_visit(user, country):
        return event(user=user, geo={"country": country})

    common_events = [make_visit(f"u{i}", f"land {i % 50}") for i in range(200)]
    edge_case_events = (
        make_visit("rare", "isle"),
        purchase("T1", at=HOUR, user="rare"),
        make_visit("new", "?"),
    )
    examples_df = propensity.build_examples(
        make_shop_tables(spark, *common_events, *edge_case_events).stg_events
    )
    model = PropensityModel.fit(examples_df.where("country != '?'"))
    scores = collect_by_key(
        model.score(examples_df), "session_key", "purchase_probability"
    )
    assert scores["rare.1"] > 1.2 * scores["new.1"] and scores["new.1"] > scores["u0.1"]


def test_training_without_positive_labels_gives_constant_score(spark):
    examples_df = propensity.build_examples(
        make_shop_tables(spark, event(), event("view_item", session=2)).stg_events
    )
    assert collect_rows(
        PropensityModel.fit(examples_df).score(examples_df), "purchase_probability"
    ) == [0.0, 0.0]


@pytest.mark.parametrize("data_dir", ["shop", "large_shop"], indirect=True)
def test_clusters_are_compact_and_numbered_by_descending_revenue(spark, data_dir):
    clustered = predictions.rfm_clusters(spark, data_dir).toArrow()
    rfm_cols = ["user_pseudo_id", *clusters.MEASURES]
    assert_same_rows(
        clustered.select(rfm_cols),
        run_sql(build_sql_statement("rfm_scores"), data_dir).select(rfm_cols),
    )
    purchasers_pdf = clustered.to_pandas()
    log_features = np.log1p(purchasers_pdf[list(clusters.MEASURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(purchasers_pdf.cluster_id).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), purchasers_pdf.cluster_id - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (
        purchasers_pdf.groupby("cluster_id").monetary_usd.mean().is_monotonic_decreasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.6 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        pytest.param([], [], id="nobody"),
        pytest.param([5.0, 5.0], [1, 1], id="one point"),
        pytest.param([-3.0, 0.0, 9.0], [2, 2, 1], id="negative counts as zero"),
        pytest.param(
            [1.0] * 40 + [1.01, 50, 900, 9e4],
            [4] * 41 + [3, 2, 1],
            id="one point dominates",
        ),
    ],
)
def test_clustering_handles_few_distinct_points(spark, revenues, expected):
    purchasers_df = make_df(
        spark,
        RFM_SCHEMA,
        [(f"{i:02}", 3, 1, revenue) for i, revenue in enumerate(revenues)],
    )
    assert (
        collect_rows(
            clusters.rfm_clusters(purchasers_df).orderBy("user_pseudo_id"), "cluster_id"
        )
        == expected
    )


@pytest.mark.parametrize("data_dir", ["shop", "large_shop"], indirect=True)
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(spark, data_dir):
    """Revenue error is only checked with at least 1,000 orders. With fewer, most days have none, which a mean cannot predict."""
    sessions_pdf = run_sql(build_sql_statement("fct_sessions"), data_dir).to_pandas()
    daily_groups = sessions_pdf.groupby(
        ["acquisition_channel", "session_date"]
    ).session_revenue_usd
    forecast_pdf = predictions.daily_forecast(spark, data_dir).toArrow().to_pandas()
    forecast_keys = list(
        zip(forecast_pdf.acquisition_channel, forecast_pdf.forecast_date)
    )
    channels = sorted(
        set(
            sessions_pdf.acquisition_channel[
                sessions_pdf.session_date <= date(2021, 1, 17)
            ]
        )
    )
    assert sorted(forecast_keys) == [
        (channel, date(2021, 1, day)) for channel in channels for day in range(18, 32)
    ]
    for metric, series, max_mae_ratio in (
        ("sessions", daily_groups.size(), 1),
        ("revenue_usd", daily_groups.sum(), 1.2),
    ):
        actual = np.array([series.get(key, 0) for key in forecast_keys])
        baseline = np.array(
            [
                series.get((channel, date(2021, 1, 11 + day.weekday())), 0)
                for channel, day in forecast_keys
            ]
        )
        assert forecast_pdf[f"actual_{metric}"].to_numpy() == pytest.approx(actual)
        if metric == "sessions" or sessions_pdf.transaction_count.sum() >= 1000:
            assert (
                abs(forecast_pdf[f"forecast_{metric}"] - actual).mean()
                < max_mae_ratio * abs(baseline - actual).mean()
            )


@pytest.mark.parametrize("data_dir", ["messy", "empty"], indirect=True)
def test_forecast_does_not_leak_holdout_data(spark, data_dir):
    sessions_df = materialize(shop(spark, data_dir).slim_sessions)
    columns = [
        "acquisition_channel",
        "forecast_date",
        "forecast_sessions",
        "forecast_revenue_usd",
    ]
    train_only_forecast = (
        forecast.daily_forecast(sessions_df.where("session_date <= '2021-01-17'"))
        .select(columns)
        .toArrow()
    )
    assert_same_rows(
        forecast.daily_forecast(sessions_df).select(columns), train_only_forecast
    )
    assert all(
        0 <= value < float("inf")
        for row in collect_rows(train_only_forecast, *columns[2:])
        for value in row
    )


def test_forecast_requires_one_week_of_training_data(spark):
    with pytest.raises(ValueError, match="a week of training"):
        forecast.daily_forecast(
            make_shop_tables(spark).slim_sessions,
            DateWindow.parse("2021-01-12", "2021-01-31"),
        )
