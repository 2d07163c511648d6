"""Each data quality check passes on a valid warehouse and detects the fault it targets."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import quality, reconciliation
from shoptrail.operators.quality import Check, QualityGateError, Measure
from tests.builders import (
    collect_by_key,
    event,
    make_df,
    purchase,
    collect_rows,
    make_shop_tables,
)

CHECKS = {
    check.name: check
    for check in (*quality.build_standard_checks(), *reconciliation.RELEASE_CHECKS)
}


def doubled(table):
    return table.union(table)


def override_columns(**expressions):
    return lambda table: table.withColumns(
        {name: F.expr(expr) for name, expr in expressions.items()}
    )


# Check name -> (target table, transform that injects the fault, expected failure count).
FAULT_INJECTIONS = {
    "source_to_stage_event_count": ("stg_events", doubled, 8),
    "session_primary_key_unique": (
        "fct_sessions",
        override_columns(session_key="string(NULL)"),
        2,
    ),
    "order_primary_key_unique": ("fct_orders", doubled, 2),
    "session_dates_in_expected_range": (
        "fct_sessions",
        override_columns(session_date="DATE '2021-02-01'"),
        2,
    ),
    "nonnegative_order_revenue": (
        "fct_orders",
        override_columns(order_revenue_usd="-0.01D"),
        2,
    ),
    "orders_reconcile_to_governed_order_keys": (
        "fct_orders",
        lambda table: table.limit(1),
        1,
    ),
    "daily_mart_sessions_reconcile": (
        "mart_daily_performance",
        override_columns(sessions="4"),
        6,
    ),
    "daily_mart_transactions_reconcile_to_orders": (
        "mart_daily_performance",
        doubled,
        2,
    ),
    "daily_mart_revenue_reconciles_to_orders": (
        "fct_orders",
        override_columns(order_revenue_usd="10.01D"),
        1,
    ),
    "cohort_retention_not_above_one": (
        "mart_purchase_cohorts",
        override_columns(observed_purchaser_retention_rate="2"),
        1,
    ),
    "events_missing_session_id": (
        "stg_events",
        override_columns(session_key="string(NULL)"),
        8,
    ),
    "purchase_events_missing_transaction_id": (
        "stg_events",
        override_columns(transaction_id="string(NULL)"),
        2,
    ),
    "duplicate_purchase_event_rows": ("stg_events", doubled, 2),
    "governed_orders_zero_revenue": (
        "fct_orders",
        override_columns(order_revenue_usd="double(NULL)"),
        2,
    ),
    "aggregate_funnel_ordering": (
        "fct_sessions",
        override_columns(has_begin_checkout="0"),
        1,
    ),
    "channel_revenue": (
        "channel_performance",
        override_columns(revenue_usd="10.01D"),
        1,
    ),
    "device_revenue": ("device_performance", lambda table: table.limit(0), 1),
    "user_type_revenue": ("user_type_performance", doubled, 1),
    "segment_revenue": ("customer_segments", doubled, 1),
    "channel_sessions": ("channel_performance", override_columns(sessions="2"), 1),
    "channel_orders": (
        "mart_executive_scorecard",
        override_columns(transactions="3"),
        1,
    ),
    "funnel_entry": (
        "mart_executive_scorecard",
        override_columns(product_view_sessions="1"),
        1,
    ),
    "funnel_never_rises": (
        "ordered_funnel",
        override_columns(sessions="stage_order"),
        1,
    ),
    "funnel_rates": (
        "ordered_funnel",
        override_columns(step_conversion_rate="step_conversion_rate - 1e-8"),
        1,
    ),
    "quality_report": (
        "dq_results",
        lambda table: table.filter("check_name != 'nonnegative_order_revenue'"),
        1,
    ),
    "comparison_count": ("mart_conversion_comparisons", doubled, 1),
    "comparison_intervals": (
        "mart_conversion_comparisons",
        override_columns(absolute_conversion_difference="0.1"),
        1,
    ),
}


@pytest.fixture(scope="module")
def sound(spark):
    """Return valid tables for two sessions that complete the funnel, one on each side of both comparisons."""
    events = []
    for number, medium in enumerate(("cpc", "referral"), start=1):
        fields = {
            "session": number,
            "params": {"ga_session_number": number},
            "traffic_source": {"medium": medium},
        }
        events += [
            event(name, **fields)
            for name in ("view_item", "add_to_cart", "begin_checkout")
        ]
        events.append(purchase(f"T{number}", **fields))
    table_names = quality.get_checked_tables(list(CHECKS.values()))
    return (
        make_shop_tables(spark, *events)
        .keep_shared()
        .keep(*table_names)
        .named(table_names)
    )


def test_valid_warehouse_passes_all_checks(sound):
    assert collect_rows(sound["dq_results"], "status") == ["PASS"] * 15
    assert (
        collect_rows(reconciliation.reconcile_snapshots(sound), "status")
        == ["PASS"] * 12
    )


@pytest.mark.parametrize("name", CHECKS)
def test_check_detects_injected_fault(sound, name):
    check, (table, inject_fault, expected_count) = CHECKS[name], FAULT_INJECTIONS[name]
    run = (
        reconciliation.reconcile_snapshots
        if check in reconciliation.RELEASE_CHECKS
        else quality.run_checks
    )
    results = run(sound | {table: inject_fault(sound[table])}, [check])
    assert collect_rows(results, "failure_count", "status") == [
        (expected_count, "WARN" if check.severity == "WARN" else "FAIL")
    ]


def test_empty_warehouse_fails_checks_with_null_failure_counts(spark):
    failures = collect_by_key(
        make_shop_tables(spark).dq_results.filter("status = 'FAIL'"),
        "check_name",
        "failure_count",
    )
    assert failures == {
        "daily_mart_sessions_reconcile": None,
        "daily_mart_transactions_reconcile_to_orders": None,
    }


def test_dq_results_accepts_custom_checks_and_timestamp(sound):
    custom_check = Check(
        "small_orders",
        "Orders exceed $20.",
        Measure("fct_orders", "count_if(order_revenue_usd <= 20)"),
    )
    tested_at = datetime(2021, 2, 1, 12, tzinfo=UTC)
    audit_df = quality.dq_results(sound, [custom_check], tested_at)
    assert collect_rows(audit_df) == [
        (tested_at, "small_orders", "ERROR", 2, "FAIL", "Orders exceed $20.")
    ]


def make_audit_df(spark, **statuses):
    schema = "check_name STRING, status STRING, severity STRING, failure_count LONG"
    return make_df(
        spark, schema, [(name, status, None, None) for name, status in statuses.items()]
    )


def test_quality_gate_allows_warnings_and_sorts_them_first(spark):
    result_df = quality.enforce_quality_gate(
        make_audit_df(spark, b="PASS", a="PASS", z="WARN")
    )
    assert collect_rows(result_df, "check_name", "gate_passed") == [
        ("z", True),
        ("a", True),
        ("b", True),
    ]


def test_quality_gate_error_lists_failed_checks_and_audit_table(spark):
    with pytest.raises(
        QualityGateError, match=r"failed checks: a, c\); see shop.dq_results"
    ):
        quality.enforce_quality_gate(
            make_audit_df(spark, c="FAIL", b="PASS", a="FAIL"), see="shop.dq_results"
        )


def test_quality_gate_rejects_empty_audit(spark):
    with pytest.raises(QualityGateError, match="no check was run"):
        quality.enforce_quality_gate(make_audit_df(spark))
