"""Tests for confidence intervals, sketches and percentiles against hand-computed and exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from shoptrail.operators import comparisons, staging
from shoptrail.plans.tables import ShopTables
from shoptrail.queries.catalog import build_sql_statement
from shoptrail.queries.comparisons import bootstrap_conversion_intervals
from shoptrail.queries.customers import approx_customer_quantiles
from shoptrail.queries.inputs import shop
from shoptrail.queries.performance import approx_distinct_users
from tests.builders import (
    DAY,
    collect_by_key,
    event,
    make_df,
    purchase,
    collect_rows,
    make_shop_tables,
)
from tests.compare import assert_same_rows, run_sql

DATASETS = pytest.mark.parametrize(
    "data_dir", ["large_shop", "messy", "empty"], indirect=True
)


def test_difference_ratio_and_standard_error(spark):
    schema = "purchase_sessions_a LONG, sessions_a LONG, purchase_sessions_b LONG, sessions_b LONG"
    counts_df = make_df(spark, schema, [(20, 100, 10, 100), (2, 4, 0, 9), (1, 4, 0, 0)])
    estimate_cols = (
        "absolute_conversion_difference",
        "relative_conversion_ratio",
        "unpooled_standard_error",
    )
    actual = collect_rows(comparisons.with_estimates(counts_df), *estimate_cols)
    assert actual == [pytest.approx((0.1, 2.0, 0.05)), (0.5, None, 0.25)]


def test_clustered_interval_is_null_for_single_user_in_both_groups(spark):
    tables = make_shop_tables(
        spark,
        *(
            event(session=number, params={"ga_session_number": number})
            for number in (1, 2)
        )
    )
    clustered_df = comparisons.clustered_conversion_comparisons(tables.fct_sessions)
    assert collect_rows(clustered_df, "comparison_name", "users", "lower_95") == [
        ("Returning vs New Sessions", 1, None)
    ]


def test_bootstrap_intervals_approximate_clustered_intervals(spark, large_shop_dir):
    clustered = run_sql(
        build_sql_statement("clustered_conversion_comparisons"), large_shop_dir
    ).sort_by("comparison_name")
    bootstrap = (
        bootstrap_conversion_intervals(spark, large_shop_dir)
        .toArrow()
        .sort_by("comparison_name")
    )
    assert bootstrap.num_rows == 2
    for actual, expected in zip(
        bootstrap.to_pylist(), clustered.to_pylist(), strict=True
    ):
        std_error = expected["clustered_standard_error"]
        assert actual["bootstrap_standard_error"] == pytest.approx(std_error, rel=0.2)
        assert actual["lower_95"] == pytest.approx(
            expected["lower_95"], abs=0.75 * std_error
        )
        assert actual["upper_95"] == pytest.approx(
            expected["upper_95"], abs=0.75 * std_error
        )


def test_bootstrap_reports_observed_difference_and_ignores_row_order(spark, data_dir):
    bootstrap = bootstrap_conversion_intervals(spark, data_dir).toArrow()
    observed_cols = ["comparison_name", "users", "absolute_conversion_difference"]
    clustered = run_sql(
        build_sql_statement("clustered_conversion_comparisons"), data_dir
    )
    assert_same_rows(bootstrap.select(observed_cols), clustered.select(observed_cols))
    shuffled_tables = ShopTables(shop(spark, data_dir).raw.repartition(7))
    rerun_df = comparisons.bootstrap_conversion_intervals(shuffled_tables.fct_sessions)
    assert sorted(collect_rows(rerun_df)) == sorted(collect_rows(bootstrap))


def test_conversions_within_seven_days_are_attributed_to_first_variant(spark):
    def make_exposure(user, variant, at=0):
        return event(
            "experiment_impression",
            at,
            user=user,
            params={"experiment_id": "e", "variant_id": variant},
        )

    exposures = (
        make_exposure("u1", "b"),
        make_exposure("u1", "control", at=1),
        make_exposure("u2", "control"),
    )
    purchases = (
        purchase("T1", at=0),
        purchase("T2", at=7 * DAY),
        purchase("T3", at=7 * DAY + 1, user="u2"),
    )
    tables = make_shop_tables(
        spark, *exposures, *purchases, purchase("T4", at=-1, user="u2")
    )
    events_df = staging.stg_events(
        tables.raw, extra_params=comparisons.EXPERIMENT_PARAMS
    )
    readout_df = comparisons.experiment_readout(events_df, tables.governed_orders)
    assert collect_by_key(
        readout_df,
        "variant_id",
        "users",
        "converted_users",
        "revenue_usd",
        "difference_from_control",
    ) == {
        "b": (1, 1, 20.0, 1.0),
        "control": (1, 0, 0.0, None),
    }


@DATASETS
def test_approx_distinct_users_are_within_five_percent(spark, data_dir):
    columns = ("session_date", "acquisition_channel", "user_pseudo_id")
    users_by_group = defaultdict(list)
    for day, channel, user in collect_rows(
        run_sql(build_sql_statement("fct_sessions"), data_dir), *columns
    ):
        users_by_group[day.toordinal(), channel].append(user)
        users_by_group[day.toordinal(), "All"].append(user)
    estimates = collect_rows(approx_distinct_users(spark, data_dir))
    windows = sorted(
        (day.toordinal(), channel, days) for day, channel, days, _, _ in estimates
    )
    assert windows == sorted(
        (*group, days) for group in users_by_group for days in (1, 7, 28)
    )
    for day, channel, days, session_count, estimate in estimates:
        window_users = [
            user
            for offset in range(days)
            for user in users_by_group[day.toordinal() - offset, channel]
        ]
        assert session_count == len(window_users)
        assert estimate == pytest.approx(len(set(window_users)), rel=0.05, abs=2)


@DATASETS
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    values_by_group = defaultdict(list)
    for customer in run_sql(
        build_sql_statement("mart_customer_summary"), data_dir
    ).to_pylist():
        for metric in ("days_to_second_observed_purchase", "observed_revenue_usd"):
            if customer[metric] is not None:
                values_by_group[customer["customer_segment"], metric].append(
                    round(customer[metric], 6)
                )
                values_by_group["All", metric].append(round(customer[metric], 6))
    actual = sorted(collect_rows(approx_customer_quantiles(spark, data_dir)))
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:3] for row in actual] == sorted(
        (*group, percentile) for group in values_by_group for percentile in percentiles
    )
    for segment, metric, percentile, count, value in actual:
        sorted_values = sorted(values_by_group[segment, metric])
        below = bisect_left(sorted_values, round(value, 6))
        at_or_below = bisect_right(sorted_values, round(value, 6))
        assert count == len(sorted_values) and below < at_or_below
        assert (
            100 * at_or_below >= (percentile - 1) * count
            and 100 * below <= (percentile + 1) * count
        )
