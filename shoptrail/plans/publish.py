"""Publish the warehouse as CSV extracts: enforce the quality gate, export, write the manifest, reconcile, then release."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from shoptrail.operators import dashboard
from shoptrail.operators.frames import union_with_label
from shoptrail.operators.quality import enforce_quality_gate, get_checked_tables
from shoptrail.operators.reconciliation import RELEASE_CHECKS, reconcile_snapshots
from shoptrail.plans.build import AUDIT_TABLE, WAREHOUSE_TABLES
from shoptrail.plans.parallel import run_concurrently
from shoptrail.plans.stored import load_warehouse
from shoptrail.sources import extracts, files, manifest
from shoptrail.sources.scratch import empty_table, materialize
from shoptrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Detail extracts for filtering in a dashboard tool, mapped to their sort columns.
DETAIL_EXTRACTS = {
    "mart_daily_performance": (
        "session_date",
        "acquisition_channel",
        "device_category",
    ),
    "fct_sessions": ("session_date", "session_start_ts"),
    "mart_weekly_executive": ("week_start",),
    "mart_product_performance": ("event_date", "-item_revenue_usd"),
    "mart_customer_summary": ("-observed_revenue_usd",),
    "mart_purchase_cohorts": ("cohort_month", "months_since_first_purchase"),
    "mart_conversion_comparisons": ("comparison_name",),
}

# Small snapshots of final results, mapped to their sort columns.
SNAPSHOTS = {
    "mart_executive_scorecard": (),
    "ordered_funnel": ("stage_order",),
    "channel_performance": ("-revenue_usd",),
    "device_performance": ("-sessions",),
    "user_type_performance": ("-revenue_usd",),
    "top_products": ("-item_revenue_usd", "item_name"),
    "customer_segments": ("-observed_revenue_usd",),
    "weekly_trend": ("week_start",),
    "dq_results": ("severity", "check_name"),
}

EXTRACTS = DETAIL_EXTRACTS | SNAPSHOTS

RECONCILED_SNAPSHOTS = tuple(get_checked_tables(RELEASE_CHECKS))

# The columns that the dashboard and the release checks need from each published result.
REQUIRED_COLUMNS = {
    "mart_executive_scorecard": """
        sessions BIGINT, product_view_sessions BIGINT, purchase_sessions BIGINT, transactions BIGINT,
        revenue_usd DOUBLE""",
    "ordered_funnel": "stage_order BIGINT, stage STRING, sessions BIGINT, step_conversion_rate DOUBLE",
    "channel_performance": "acquisition_channel STRING, sessions BIGINT, transactions BIGINT, revenue_usd DOUBLE",
    "device_performance": "revenue_usd DOUBLE",
    "user_type_performance": "user_type STRING, revenue_usd DOUBLE",
    "customer_segments": "observed_revenue_usd DOUBLE",
    "weekly_trend": "week_start DATE, revenue_usd DOUBLE, session_conversion_rate DOUBLE",
    "dq_results": "severity STRING, status STRING",
    "mart_conversion_comparisons": """
        absolute_conversion_difference DOUBLE, lower_95_ci_absolute_difference DOUBLE,
        upper_95_ci_absolute_difference DOUBLE""",
}

# Commit marker, written last. A release directory without it is incomplete or failed validation.
_RELEASE_MARKER_FILE = "_released.json"

_REVENUE_COLUMNS = (
    "revenue_usd",
    "session_revenue_usd",
    "order_revenue_usd",
    "item_revenue_usd",
    "observed_revenue_usd",
)


def find_revenue_column(df: DataFrame) -> str | None:
    """Return the name of the DataFrame's revenue column, or None if it has none."""
    return next((column for column in _REVENUE_COLUMNS if column in df.columns), None)


def export_extracts(results: Mapping[str, DataFrame], root: str) -> None:
    """Write each result as a sorted extract to `<root>/<name>`, overwriting any existing extract."""
    spark = next(iter(results.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: extracts.write_extract(
            results[name], f"{root}/{name}", EXTRACTS[name]
        ),
        results,
    )


def describe_extracts(results: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Read back the `export_extracts` output and return each extract's size, revenue and out-of-order row count."""
    spark = next(iter(results.values())).sparkSession

    def describe_extract(name: str) -> DataFrame:
        extract_df = extracts.read_extract(
            spark, f"{root}/{name}", results[name].schema, allow_empty=True
        )
        return extracts.inspect_extract(
            extract_df, EXTRACTS[name], find_revenue_column(extract_df)
        ).select(
            "row_count",
            lit(len(extract_df.columns)).cast("long").alias("column_count"),
            col("amount").alias("revenue_usd"),
            "out_of_order_rows",
        )

    return union_with_label(
        "extract_name", run_concurrently(spark, describe_extract, results)
    )


def read_snapshot(
    spark: SparkSession, root: str, name: str, allow_empty: bool = False
) -> DataFrame:
    return extracts.read_extract(
        spark, f"{root}/{name}", REQUIRED_COLUMNS[name], allow_empty
    )


def reconcile_release(spark: SparkSession, root: str) -> DataFrame:
    """Run all release checks against the snapshot files under `root` and return the results."""
    snapshots = run_concurrently(
        spark,
        lambda name: read_snapshot(spark, root, name, allow_empty=True),
        RECONCILED_SNAPSHOTS,
    )
    return materialize(reconcile_snapshots(snapshots))


def verify_release(spark: SparkSession, root: str) -> DataFrame:
    """Check whether the files of each extract under `root` still match the manifest."""
    actual = manifest.compute_file_stats(spark, root)
    expected = manifest.read_manifest(spark, root)
    return materialize(manifest.verify_manifest(actual, expected))


def publish(warehouse: Warehouse, destination: str) -> str:
    """Publish all sixteen extracts of a stored warehouse and return the release path.

    Each release is written to a new directory. `get_current_release_path` only returns it once the audit has
    passed the quality gate and the written snapshots reconcile. Otherwise `QualityGateError` is raised and
    previous releases are left unchanged.
    """
    enforce_quality_gate(
        warehouse.read(AUDIT_TABLE), see=warehouse.address(AUDIT_TABLE)
    )
    spark = warehouse.spark
    tables = load_warehouse(warehouse)
    root = f"{destination}/release-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    export_extracts(tables.named(EXTRACTS), root)
    manifest.write_manifest(spark, root, tables.window)
    enforce_quality_gate(reconcile_release(spark, root), see=f"the snapshots in {root}")
    files.write_json(
        spark,
        f"{root}/{_RELEASE_MARKER_FILE}",
        {"released_at": datetime.now(UTC).isoformat()},
    )
    logger.info("published %s", root)
    return root


def get_current_release_path(spark: SparkSession, destination: str) -> str:
    """Return the path of the latest release that passed all checks."""
    marker_paths = files.glob_paths(
        spark, f"{destination}/release-*/{_RELEASE_MARKER_FILE}"
    )
    if not marker_paths:
        raise extracts.MissingExtractError(
            f"nothing has been published to {destination}"
        )
    return f"{destination}/{marker_paths[-1].split('/')[-2]}"


def compare_warehouse_to_release(warehouse: Warehouse, destination: str) -> DataFrame:
    """Compare each result's row count and revenue in the warehouse and the current release. Null means missing."""
    spark = warehouse.spark
    tables = load_warehouse(warehouse)
    results_by_side = {"stored": tables.named(WAREHOUSE_TABLES), "released": {}}
    with suppress(extracts.MissingExtractError):
        root = get_current_release_path(spark, destination)
        expected = tables.named(EXTRACTS)
        results_by_side["released"] = run_concurrently(
            spark,
            lambda name: extracts.read_extract(
                spark, f"{root}/{name}", expected[name].schema, True
            ),
            EXTRACTS,
        )
    metrics = spark.range(1).select(
        explode(lit([*WAREHOUSE_TABLES, *EXTRACTS])).alias("result_name")
    )
    metrics = metrics.selectExpr(
        "string(NULL) AS side",
        "result_name",
        "0L AS rows",
        "double(NULL) AS revenue_usd",
    )
    for side, results in results_by_side.items():
        for name, df in results.items():
            revenue_expr = f"sum(double({find_revenue_column(df) or 'NULL'}))"
            metrics = metrics.union(
                df.selectExpr(f"'{side}'", f"'{name}'", "count(*)", revenue_expr)
            )
    pivot_exprs = (
        f"sum({metric}) FILTER (WHERE side = '{side}') AS {side}_{metric}"
        for metric in ("rows", "revenue_usd")
        for side in results_by_side
    )
    return materialize(metrics.groupBy("result_name").agg(*map(expr, pivot_exprs)))


def read_published_cards(spark: SparkSession, root: str) -> DataFrame:
    """Return the dashboard's KPI cards. The scorecard snapshot must be non-empty and have the required columns."""
    return dashboard.kpi_cards(read_snapshot(spark, root, "mart_executive_scorecard"))


def read_published_series(spark: SparkSession, root: str) -> DataFrame:
    """Return the dashboard's chart series. A missing or empty snapshot logs a warning and leaves its charts blank."""

    def read_snapshot_or_empty(name: str) -> DataFrame:
        try:
            return read_snapshot(spark, root, name)
        except (extracts.MissingExtractError, extracts.EmptyExtractError) as error:
            logger.warning("%s", error)
            return empty_table(spark, REQUIRED_COLUMNS[name])

    return dashboard.dashboard_series(
        run_concurrently(spark, read_snapshot_or_empty, dashboard.CHARTED_SNAPSHOTS)
    )
