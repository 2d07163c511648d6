"""Data quality checks and the quality gate for the warehouse tables.

A failed ERROR check blocks publication. A WARN check reports a tracking issue that consumers should be aware
of. Checks are declarative, so each table is scanned once no matter how many checks reference it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_and,
    col,
    current_timestamp,
    expr,
    inline,
    lit,
    row_number,
    when,
    zeroifnull,
)

from shoptrail.functions.keys import order_key
from shoptrail.operators.frames import combine_totals
from shoptrail.window import DEFAULT_WINDOW, DateWindow

ONE_CENT = 0.01


@dataclass(frozen=True)
class Measure:
    """A scalar metric defined by a SQL aggregate expression over a table."""

    table: str
    aggregate: str


@dataclass(frozen=True)
class Check:
    """A data quality rule whose failure count is `measure`, or its absolute difference from `against` if set.

    With a `tolerance`, the count is 1 if the difference exceeds it and 0 otherwise, and null totals are treated as 0.
    """

    name: str
    expectation: str
    measure: Measure
    against: Measure | None = None
    tolerance: float | None = None
    severity: str = "ERROR"

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (self.measure, self.against) if self.against else (self.measure,)

    def failure_count(self, measure_values: Mapping[Measure, Column]) -> Column:
        if self.against is None:
            return measure_values[self.measure]
        actual = measure_values[self.measure]
        expected = measure_values[self.against]
        if self.tolerance is None:
            return F.abs(actual - expected)
        return F.abs(zeroifnull(actual) - zeroifnull(expected)) > self.tolerance


class QualityGateError(RuntimeError):
    """Raised to block publication when a blocking check fails or no checks were run."""


_ORDER_COUNT = Measure("fct_orders", "count(*)")
_DISTINCT_PURCHASE_KEY_COUNT = Measure("stg_events", "count(DISTINCT purchase_key)")

WARNING_CHECKS = (
    Check(
        "events_missing_session_id",
        "Every event has a user and a session id; the others appear in no session or order.",
        Measure("stg_events", "count(*) - count(session_key)"),
        severity="WARN",
    ),
    Check(
        "purchase_events_missing_transaction_id",
        "Every purchase has a transaction id; the others count as one order per session.",
        Measure(
            "stg_events",
            "count(*) FILTER (WHERE event_name = 'purchase' AND transaction_id IS NULL)",
        ),
        severity="WARN",
    ),
    Check(
        "duplicate_purchase_event_rows",
        "Each order is sent once; further copies are merged into it.",
        Measure("stg_events", "count(purchase_key)"),
        against=_DISTINCT_PURCHASE_KEY_COUNT,
        severity="WARN",
    ),
    Check(
        "governed_orders_zero_revenue",
        "Every order has revenue; the others count as conversions but lower the order value.",
        Measure("fct_orders", "count(*) - count_if(order_revenue_usd != 0)"),
        severity="WARN",
    ),
    Check(
        "aggregate_funnel_ordering",
        "No funnel stage occurs in more sessions than the stage before it.",
        Measure(
            "fct_sessions",
            """(least(sum(has_product_view - has_add_to_cart), sum(has_add_to_cart - has_begin_checkout),
                      sum(has_begin_checkout - has_purchase)) < 0) IS TRUE""",
        ),
        severity="WARN",
    ),
)

DAILY_MART_CHECKS = (
    Check(
        "daily_mart_sessions_reconcile",
        "The daily mart counts every session once.",
        Measure("mart_daily_performance", "sum(sessions)"),
        against=Measure("fct_sessions", "count(*)"),
    ),
    Check(
        "daily_mart_transactions_reconcile_to_orders",
        "The daily mart counts every order once.",
        Measure("mart_daily_performance", "sum(transactions)"),
        against=_ORDER_COUNT,
    ),
    Check(
        "daily_mart_revenue_reconciles_to_orders",
        "The daily mart has the revenue of the orders, to the cent.",
        Measure("mart_daily_performance", "sum(revenue_usd)"),
        against=Measure("fct_orders", "sum(order_revenue_usd)"),
        tolerance=ONE_CENT,
    ),
)


def build_blocking_checks(
    window: DateWindow = DEFAULT_WINDOW, late_row_count: int = 0
) -> tuple[Check, ...]:
    """Build the checks that must pass before publication.

    The expected event count for the window is the `source_events` row count plus `late_row_count`.
    """
    return (
        Check(
            "source_to_stage_event_count",
            "Staging has exactly as many events as the source has in the window.",
            Measure("stg_events", "count(*)"),
            against=Measure("source_events", f"count(*) + {late_row_count}"),
        ),
        Check(
            "session_primary_key_unique",
            "Every session has a key of its own.",
            Measure("fct_sessions", "count(*)"),
            against=Measure("fct_sessions", "count(DISTINCT session_key)"),
        ),
        Check(
            "order_primary_key_unique",
            "Every order has a key of its own.",
            _ORDER_COUNT,
            against=Measure("fct_orders", "count(DISTINCT order_key)"),
        ),
        Check(
            "session_dates_in_expected_range",
            f"Every session is dated from {window.start} to {window.end}.",
            Measure(
                "fct_sessions",
                f"count_if(session_date < '{window.start}' OR session_date > '{window.end}')",
            ),
        ),
        Check(
            "nonnegative_order_revenue",
            "No order has negative revenue.",
            Measure("fct_orders", "count_if(order_revenue_usd < 0)"),
        ),
        Check(
            "orders_reconcile_to_governed_order_keys",
            "There is one order for each order key among the staged purchases with a session.",
            _ORDER_COUNT,
            against=_DISTINCT_PURCHASE_KEY_COUNT,
        ),
        *DAILY_MART_CHECKS,
        Check(
            "cohort_retention_not_above_one",
            "No cohort has more active purchasers than members.",
            Measure(
                "mart_purchase_cohorts",
                "count_if(observed_purchaser_retention_rate > 1)",
            ),
        ),
    )


def build_standard_checks(
    window: DateWindow = DEFAULT_WINDOW, late_row_count: int = 0
) -> tuple[Check, ...]:
    return (*build_blocking_checks(window, late_row_count), *WARNING_CHECKS)


def get_checked_tables(checks: Sequence[Check]) -> list[str]:
    """Return the distinct names of the tables that the checks read."""
    return list(
        dict.fromkeys(measure.table for check in checks for measure in check.measures)
    )


def _add_check_columns(table_name: str, df: DataFrame) -> DataFrame:
    if table_name != "stg_events":
        return df
    is_order = expr("event_name = 'purchase' AND session_key IS NOT NULL")
    return df.withColumn("purchase_key", when(is_order, order_key()))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count and status. A null failure count never passes."""
    measures = dict.fromkeys(measure for check in checks for measure in check.measures)
    aliases = {measure: f"measure_{index}" for index, measure in enumerate(measures)}

    def compute_measures(table_name: str) -> DataFrame:
        agg_exprs = (
            f"{measure.aggregate} AS {alias}"
            for measure, alias in aliases.items()
            if measure.table == table_name
        )
        return _add_check_columns(table_name, tables[table_name]).selectExpr(*agg_exprs)

    measure_values = {measure: col(alias) for measure, alias in aliases.items()}
    results = arrays_zip(
        lit([check.name for check in checks]).alias("check_name"),
        lit([check.severity for check in checks]).alias("severity"),
        array(
            *(check.failure_count(measure_values).cast("long") for check in checks)
        ).alias("failure_count"),
        lit([check.expectation for check in checks]).alias("expectation"),
    )
    status = when(col("failure_count") == 0, "PASS").when(
        col("severity") == "WARN", "WARN"
    )
    return (
        combine_totals(*map(compute_measures, get_checked_tables(checks)))
        .select(inline(results))
        .select(
            "check_name",
            "severity",
            "failure_count",
            status.otherwise("FAIL").alias("status"),
            "expectation",
        )
    )


def dq_results(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    tested_at: datetime | None = None,
) -> DataFrame:
    """Build the audit table by adding the run timestamp to the output of `run_checks`."""
    run_timestamp = current_timestamp() if tested_at is None else lit(tested_at)
    return run_checks(tables, checks).select(run_timestamp.alias("tested_at"), "*")


def rank_audit_results(results: DataFrame) -> DataFrame:
    """Rank checks by status (FAIL, WARN, PASS) and add the overall `gate_passed` flag to each row."""
    status_window = Window.orderBy(
        array_position(lit(["FAIL", "WARN", "PASS"]), col("status")), "check_name"
    )
    unbounded_window = status_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return results.select(
        row_number().over(status_window).cast("long").alias("audit_position"),
        "check_name",
        "severity",
        "failure_count",
        "status",
        bool_and(col("status") != "FAIL").over(unbounded_window).alias("gate_passed"),
    )


def enforce_quality_gate(
    results: DataFrame, see: str = "the check results"
) -> DataFrame:
    """Return the ranked audit results, or raise `QualityGateError` if any check has status FAIL or none were run.

    The error message lists every failed check and points to the location given by `see`.
    """
    status_rows = results.select("check_name", "status").collect()
    failed_checks = sorted(
        row.check_name for row in status_rows if row.status == "FAIL"
    )
    if failed_checks or not status_rows:
        reason = (
            f"failed checks: {', '.join(failed_checks)}"
            if failed_checks
            else "no check was run"
        )
        raise QualityGateError(f"publication is blocked ({reason}); see {see}")
    return rank_audit_results(results)
