"""Compare tracked revenue with line items, refunds, the order ledger and ad spend."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import orders, products, revenue
from shoptrail.plans.report import report
from shoptrail.queries.inputs import shop
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def order_item_reconciliation(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Reconcile each order's revenue and quantity with its line item totals."""
    tables = shop(spark, data_dir, window, warehouse)
    return revenue.order_item_reconciliation(
        tables.governed_orders, products.purchase_lines(tables.stg_item_events)
    )


def net_revenue_after_refunds(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return refunds and net revenue per order. Unmatched refunds are written to the warehouse and reported."""
    tables = shop(spark, data_dir, window, warehouse).keep("governed_orders", "refunds")
    warehouse = warehouse or Warehouse.temporary(spark)
    unmatched_refunds = warehouse.replace(
        "unmatched_refunds",
        revenue.unmatched_refunds(tables.governed_orders, tables.refunds),
    )
    totals = unmatched_refunds.selectExpr(
        "sum(refund_count) AS refund_count", "sum(refunded_usd) AS refunded_usd"
    )
    report(warehouse, {"unmatched_refund_totals": totals})
    return revenue.net_revenue_after_refunds(tables.governed_orders, tables.refunds)


def refund_coverage(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Measure the share of tracked refunds that match an order. Check this before relying on net revenue."""
    tables = shop(spark, data_dir, window, warehouse).keep("refunds")
    return revenue.refund_coverage(tables.governed_orders, tables.refunds)


def reconcile_order_ledger(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Reconcile tracked orders and refunds with the current state of the order management system."""
    tables = shop(spark, data_dir, window, warehouse)
    ledger = read_input(spark, data_dir, "order_ledger")
    return revenue.reconcile_order_ledger(
        tables.governed_orders, tables.refunds, ledger, window
    )


def restate_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill missing order revenue from the ledger, write the corrections, and restate weekly revenue."""
    tables = (
        shop(spark, data_dir, window, warehouse)
        .keep("governed_orders")
        .keep("slim_sessions")
    )
    ledger_orders = revenue.get_latest_ledger_orders(
        read_input(spark, data_dir, "order_ledger"), window
    )
    corrections = revenue.revenue_repairs(
        tables.governed_orders, tables.slim_sessions, ledger_orders
    )
    corrections = (warehouse or Warehouse.temporary(spark)).replace(
        "revenue_repairs", corrections
    )
    return revenue.restate_weekly_revenue(tables.mart_weekly_executive, corrections)


def channel_spend_return(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute monthly return on ad spend (ROAS) and cost per new purchaser by channel."""
    tables = shop(spark, data_dir, window, warehouse)
    orders_with_channel = orders.fct_orders(
        tables.sequenced_orders, tables.slim_sessions, ["acquisition_channel"]
    )
    return revenue.channel_spend_return(
        orders_with_channel, read_input(spark, data_dir, "ad_spend"), window
    )
