"""Reconcile tracked revenue with line items, refunds and the order ledger, and compare it with ad spend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoptrail.functions.keys import transaction_order_key
from shoptrail.functions.measures import relative_change, total
from shoptrail.functions.times import month_start, utc_date, week_start
from shoptrail.operators.channels import classify_channel
from shoptrail.operators.quality import ONE_CENT
from shoptrail.operators.skew import salted_join
from shoptrail.sources.scratch import materialize
from shoptrail.window import DEFAULT_WINDOW, DateWindow

_TRANSACTION_KEYS = ["user_pseudo_id", "transaction_id"]
# Unlike the transaction id, this key is unique and non-null on orders, so joins on it have no hot keys.
_ORDER_JOIN_KEYS = ["order_key", "user_pseudo_id"]

_AD_FIELDS = {"source": "ad_source", "medium": "ad_medium", "campaign": "ad_campaign"}


def _exceeds_tolerance(left_col: str, right_col: str, tolerance: float) -> Column:
    return F.abs(zeroifnull(left_col) - zeroifnull(right_col)) > tolerance


def order_item_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile orders with their deduplicated purchase lines and classify the outcome for each order key."""
    line_totals = (
        lines.filter("order_key IS NOT NULL")
        .groupBy("order_key")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("line_quantity"),
            F.sum("item_revenue_in_usd").alias("line_revenue_usd"),
        )
    )
    outcome = (
        when(isnull("is_order"), "no_order")
        .when(col("line_count") == 0, "no_lines")
        .when(
            _exceeds_tolerance("order_revenue_usd", "line_revenue_usd", ONE_CENT),
            "revenue_differs",
        )
        .when(
            _exceeds_tolerance("item_quantity", "line_quantity", 0), "quantity_differs"
        )
        .otherwise("matched")
    )
    return (
        orders.selectExpr(
            "order_key", "order_revenue_usd", "item_quantity", "true AS is_order"
        )
        .join(line_totals, "order_key", "full")
        .fillna(0, ["line_count", "line_quantity", "line_revenue_usd"])
        .withColumn("outcome", outcome)
        .drop("is_order")
    )


def aggregate_refunds(events: DataFrame) -> DataFrame:
    """Deduplicate refund events and aggregate them by user and transaction id."""
    return (
        events.filter("event_name = 'refund'")
        .select(*_TRANSACTION_KEYS, "event_ts", "refund_value_usd")
        .distinct()
        .groupBy(*_TRANSACTION_KEYS)
        .agg(
            count("*").alias("refund_count"),
            total("refund_value_usd").alias("refunded_usd"),
            F.min("event_ts").alias("first_refund_ts"),
        )
        .withColumn("order_key", transaction_order_key())
    )


def net_revenue_after_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Join orders to the output of `aggregate_refunds` and compute net revenue, which can be negative."""
    return orders.join(refunds, _ORDER_JOIN_KEYS, "left").selectExpr(
        "order_key",
        "order_date",
        "order_revenue_usd",
        "zeroifnull(refund_count) AS refund_count",
        "zeroifnull(refunded_usd) AS refunded_usd",
        "first_refund_ts",
        "zeroifnull(order_revenue_usd) - zeroifnull(refunded_usd) AS net_revenue_usd",
    )


def unmatched_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the `aggregate_refunds` rows that match no order and are therefore excluded from net revenue."""
    return refunds.join(orders, _ORDER_JOIN_KEYS, "left_anti").drop("order_key")


def refund_coverage(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Summarize tracked refunds by outcome: matched to an order, or the reason for the mismatch."""
    outcome = (
        when(isnull("user_pseudo_id"), "no_user")
        .when(isnull("transaction_id"), "no_transaction_id")
        .when(isnull("order_ts"), "unknown_order")
        .when(
            col("refunded_usd") - zeroifnull("order_revenue_usd") > ONE_CENT / 2,
            "exceeds_order",
        )
        .otherwise("matched")
    )
    # Keep null keys out of the join: they never match and would all be shuffled to one partition.
    with_key = refunds.filter("order_key IS NOT NULL")
    without_key = refunds.filter("order_key IS NULL")
    joined = with_key.join(
        orders.select("order_key", "order_ts", "order_revenue_usd"), "order_key", "left"
    )
    return (
        joined.unionByName(without_key, allowMissingColumns=True)
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("refund_count").alias("refund_count"),
            F.sum("refunded_usd").alias("refunded_usd"),
        )
    )


def get_latest_ledger_orders(
    ledger: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the latest state of each order whose first change log entry falls within the date window."""
    state = struct(
        "changed_at",
        "entry_id",
        *_TRANSACTION_KEYS,
        "order_status",
        "amount_usd",
        "refunded_usd",
    )
    return (
        ledger.groupBy("order_id")
        .agg(F.min("changed_at").alias("created_at"), F.max(state).alias("state"))
        .filter(window.contains(utc_date("created_at")))
        .selectExpr(
            "order_id",
            "state.user_pseudo_id",
            "state.transaction_id",
            "state.order_status",
            "double(state.amount_usd) AS ledger_amount_usd",
            "double(state.refunded_usd) AS ledger_refunded_usd",
        )
    )


def reconcile_order_ledger(
    orders: DataFrame,
    refunds: DataFrame,
    ledger: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Join tracked orders to ledger orders on user and transaction id, and classify the outcome of each row.

    Unmatched orders from either side are kept, as in a full outer join.
    """
    tracked_orders = materialize(
        orders.join(
            refunds.drop("transaction_id"), _ORDER_JOIN_KEYS, "left"
        ).selectExpr(
            *_TRANSACTION_KEYS,
            "order_key",
            "order_revenue_usd AS tracked_revenue_usd",
            "zeroifnull(refunded_usd) AS tracked_refunded_usd",
        )
    )
    ledger_orders = materialize(get_latest_ledger_orders(ledger, window))
    # A full outer join would shuffle all of a user's null-id orders to one partition, and cannot be salted.
    with_id = tracked_orders.filter("transaction_id IS NOT NULL")
    without_id = tracked_orders.filter("transaction_id IS NULL")
    unmatched_orders = with_id.join(
        ledger_orders.select(*_TRANSACTION_KEYS).distinct(),
        _TRANSACTION_KEYS,
        "left_anti",
    )
    joined = salted_join(ledger_orders, with_id, _TRANSACTION_KEYS, "left").unionByName(
        unmatched_orders.unionByName(without_id), allowMissingColumns=True
    )
    outcome = (
        when(isnull("order_key"), "ledger_only")
        .when(isnull("order_id"), "tracking_only")
        .when(col("order_status") == "cancelled", "cancelled")
        .when(
            _exceeds_tolerance(
                "tracked_revenue_usd", "ledger_amount_usd", ONE_CENT / 2
            ),
            "amount_differs",
        )
        .when(
            _exceeds_tolerance(
                "tracked_refunded_usd", "ledger_refunded_usd", ONE_CENT / 2
            ),
            "refund_differs",
        )
        .otherwise("matched")
    )
    amount_cols = (
        "tracked_revenue_usd",
        "tracked_refunded_usd",
        "ledger_amount_usd",
        "ledger_refunded_usd",
    )
    return joined.select(
        "order_key", "order_id", *amount_cols, outcome.alias("outcome")
    )


def revenue_repairs(
    orders: DataFrame, sessions: DataFrame, ledger_orders: DataFrame
) -> DataFrame:
    """Return orders with zero or null revenue, with their session week and `repair_usd` from the ledger.

    `repair_usd` is the largest positive amount among the matching, non-cancelled rows from
    `get_latest_ledger_orders`, or null if there are none.
    """
    zero_revenue_orders = materialize(
        orders.filter("zeroifnull(order_revenue_usd) = 0")
    )
    session_weeks = sessions.filter("has_purchase = 1").select(
        "session_key", week_start("session_date").alias("week_start")
    )
    ledger_amounts = (
        ledger_orders.filter("order_status != 'cancelled' AND ledger_amount_usd > 0")
        .groupBy(transaction_order_key().alias("order_key"), *_TRANSACTION_KEYS)
        .agg(F.max("ledger_amount_usd").alias("repair_usd"))
    )
    repairs = salted_join(zero_revenue_orders, session_weeks, ["session_key"]).join(
        ledger_amounts, ["order_key", *_TRANSACTION_KEYS], "left"
    )
    return repairs.select("order_key", "week_start", "repair_usd")


def restate_weekly_revenue(weekly: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return weekly revenue before and after `revenue_repairs`, to distinguish real declines from tracking gaps."""
    repair_totals = repairs.groupBy("week_start").agg(
        count("*").alias("orders_without_revenue"),
        count("repair_usd").alias("repaired_orders"),
        F.sum("repair_usd").alias("recovered_usd"),
    )
    tracked_revenue = weekly.select(
        "week_start", "revenue_usd", "revenue_week_over_week_change"
    )
    restated_revenue = col("revenue_usd") + col("recovered_usd")
    # An unpartitioned window is safe here because the input has only one row per week.
    weekly_change = relative_change(
        restated_revenue, lag(restated_revenue).over(Window.orderBy("week_start"))
    )
    joined = tracked_revenue.join(repair_totals, "week_start", "left").fillna(
        0, repair_totals.columns[1:]
    )
    return joined.withColumns(
        {
            "restated_revenue_usd": restated_revenue,
            "restated_week_over_week_change": weekly_change,
        }
    )


def channel_spend_return(
    orders: DataFrame, ad_spend: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute return on ad spend and customer acquisition cost by month and channel.

    `orders` must include `order_number_observed`. Ad platforms restate their costs, so only the latest
    report for each ad and day is used.
    """
    latest_reports = (
        ad_spend.filter(window.contains(col("spend_date")))
        .groupBy("ad_id", "spend_date")
        .agg(
            F.max(struct("reported_at", *_AD_FIELDS.values(), "cost_usd")).alias(
                "latest"
            )
        )
        .select("spend_date", "latest.*")
    )
    costs = classify_channel(latest_reports, fields=_AD_FIELDS).selectExpr(
        "spend_date AS day", "acquisition_channel", "cost_usd"
    )
    sales = orders.selectExpr(
        "order_date AS day",
        "acquisition_channel",
        "order_revenue_usd",
        "order_number_observed",
    )
    monthly_totals = (
        costs.unionByName(sales, allowMissingColumns=True)
        .groupBy(month_start("day").alias("month_start"), "acquisition_channel")
        .agg(
            total("cost_usd").cast("double").alias("spend_usd"),
            count("order_number_observed").alias("transactions"),
            total("order_revenue_usd").alias("revenue_usd"),
            count_if(col("order_number_observed") == 1).alias("new_purchasers"),
        )
    )
    return monthly_totals.withColumns(
        {
            "return_on_spend": try_divide("revenue_usd", "spend_usd"),
            "acquisition_cost_usd": try_divide("spend_usd", "new_purchasers"),
        }
    )
