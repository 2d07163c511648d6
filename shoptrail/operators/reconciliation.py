"""Pre-release reconciliation checks that verify result snapshots are consistent with each other."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag

from shoptrail.operators.comparisons import STANDARD_COMPARISONS
from shoptrail.operators.quality import (
    ONE_CENT,
    Check,
    Measure,
    build_blocking_checks,
    run_checks,
)

RATE_TOLERANCE = 1e-9


def _build_scorecard_check(
    name: str, snapshot: str, value_expr: str, scorecard_col: str, tolerance: float = 0
) -> Check:
    return Check(
        name,
        f"{snapshot} agrees with the scorecard's {scorecard_col}.",
        Measure(snapshot, f"sum({value_expr})"),
        against=Measure("mart_executive_scorecard", f"sum({scorecard_col})"),
        tolerance=tolerance,
    )


REVENUE_CHECKS = (
    _build_scorecard_check(
        "channel_revenue", "channel_performance", "revenue_usd", "revenue_usd", ONE_CENT
    ),
    _build_scorecard_check(
        "device_revenue", "device_performance", "revenue_usd", "revenue_usd", ONE_CENT
    ),
    _build_scorecard_check(
        "user_type_revenue",
        "user_type_performance",
        "revenue_usd",
        "revenue_usd",
        ONE_CENT,
    ),
    _build_scorecard_check(
        "segment_revenue",
        "customer_segments",
        "observed_revenue_usd",
        "revenue_usd",
        ONE_CENT,
    ),
)

CHANNEL_COUNT_CHECKS = (
    _build_scorecard_check(
        "channel_sessions", "channel_performance", "sessions", "sessions"
    ),
    _build_scorecard_check(
        "channel_orders", "channel_performance", "transactions", "transactions"
    ),
)

FUNNEL_CHECKS = (
    _build_scorecard_check(
        "funnel_entry",
        "ordered_funnel",
        "if(stage_order = 1, sessions, 0)",
        "product_view_sessions",
    ),
    Check(
        "funnel_never_rises",
        "No funnel stage has more sessions than the one before it.",
        Measure("ordered_funnel", "count_if(sessions > previous_sessions) > 0"),
    ),
    Check(
        "funnel_rates",
        "The funnel's step rates follow from its counts.",
        Measure(
            "ordered_funnel",
            f"""count(step_conversion_rate) != count_if(
                    abs(step_conversion_rate - try_divide(sessions, previous_sessions)) <= {RATE_TOLERANCE})""",
        ),
    ),
)


def build_quality_report_checks(
    expected_count: int = len(build_blocking_checks()),
) -> tuple[Check, ...]:
    return (
        Check(
            "quality_report",
            f"The audit holds {expected_count} blocking checks, all passed.",
            Measure(
                "dq_results",
                f"""count_if(severity = 'ERROR') != {expected_count}
                    OR count_if(severity = 'ERROR' AND status = 'PASS') != {expected_count}""",
            ),
        ),
    )


def build_interval_checks(
    expected_count: int = len(STANDARD_COMPARISONS),
) -> tuple[Check, ...]:
    return (
        Check(
            "comparison_count",
            f"All {expected_count} conversion comparisons are present.",
            Measure("mart_conversion_comparisons", f"count(*) != {expected_count}"),
        ),
        Check(
            "comparison_intervals",
            "Each conversion difference lies within its interval.",
            Measure(
                "mart_conversion_comparisons",
                """count(*) != count_if(absolute_conversion_difference
                       BETWEEN lower_95_ci_absolute_difference AND upper_95_ci_absolute_difference)""",
            ),
        ),
    )


RELEASE_CHECKS = (
    *REVENUE_CHECKS,
    *CHANNEL_COUNT_CHECKS,
    *FUNNEL_CHECKS,
    *build_quality_report_checks(),
    *build_interval_checks(),
)


def reconcile_snapshots(
    snapshots: Mapping[str, DataFrame], checks: Sequence[Check] = RELEASE_CHECKS
) -> DataFrame:
    """Return one row per check in the `run_checks` schema, with a failure count of 1 for each failed check."""
    tables = dict(snapshots)
    if "ordered_funnel" in tables:
        previous_sessions = lag("sessions").over(Window.orderBy("stage_order"))
        tables["ordered_funnel"] = tables["ordered_funnel"].withColumn(
            "previous_sessions", previous_sessions
        )
    return run_checks(tables, checks)
