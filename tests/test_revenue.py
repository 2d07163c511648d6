from datetime import date
from decimal import Decimal

from shoptrail.operators import revenue
from tests.builders import (
    DAY,
    collect_by_key,
    event,
    make_df,
    timestamp_at,
    purchase,
    collect_rows,
    make_shop_tables,
)


def refund(transaction_id, amount, at=DAY):
    return event(
        "refund",
        at,
        session=None,
        ecommerce={"transaction_id": transaction_id, "refund_value_in_usd": amount},
    )


def test_refunds_are_deduplicated_and_unmatched_refunds_are_reported(spark):
    refunds = (
        refund("T1", 4.0),
        refund("T1", 4.0),
        refund("T1", 8.0, at=-1),
        refund("T9", 1.0),
        refund(None, 2.0),
    )
    tables = make_shop_tables(
        spark, purchase("T1", 10.0), purchase(None, 3.0), *refunds
    )
    net_revenue_df = revenue.net_revenue_after_refunds(
        tables.governed_orders, tables.refunds
    )
    assert sorted(collect_rows(net_revenue_df, "refund_count", "net_revenue_usd")) == [
        (0, 3.0),
        (2, -2.0),
    ]
    unmatched_df = revenue.unmatched_refunds(tables.governed_orders, tables.refunds)
    assert collect_by_key(unmatched_df, "transaction_id", "refunded_usd") == {
        "T9": 1.0,
        None: 2.0,
    }


def test_ledger_reconciliation_outcomes(spark):
    tables = make_shop_tables(
        spark, *(purchase(f"T{number}") for number in range(1, 6))
    )
    order_states = [
        (1, "paid", "9.00", None),
        (1, "shipped", "10.00", None),
        (2, "cancelled", "0.00", None),
        (3, "paid", "10.01", None),
        (4, "refunded", "10.00", Decimal("10.00")),
        (6, "paid", "10.00", None),
    ]
    entries = [
        (
            entry_id,
            order_id,
            f"T{order_id}",
            "u1",
            status,
            Decimal(amount),
            refunded,
            timestamp_at(0),
        )
        for entry_id, (order_id, status, amount, refunded) in enumerate(order_states)
    ]
    ledger_df = make_df(spark, "order_ledger", entries * 2)
    reconciled_df = revenue.reconcile_order_ledger(
        tables.governed_orders, tables.refunds, ledger_df
    )
    assert collect_by_key(reconciled_df, "order_id", "outcome") == {
        1: "matched",
        2: "cancelled",
        3: "amount_differs",
        4: "refund_differs",
        None: "tracking_only",
        6: "ledger_only",
    }


def test_channel_spend_uses_latest_cost_report(spark):
    ad = {"ad_id": 1, "spend_date": date(2020, 11, 2), "ad_medium": "cpc"}
    costs = {timestamp_at(0): Decimal("90.00"), timestamp_at(DAY): Decimal("5.00")}
    reports = [
        ad | {"reported_at": reported_at, "cost_usd": cost}
        for reported_at, cost in costs.items()
    ]
    orders_df = make_shop_tables(
        spark, purchase("T1", 20.0, traffic_source={"medium": "cpc"})
    ).fct_orders
    monthly_df = revenue.channel_spend_return(
        orders_df, make_df(spark, "ad_spend", reports * 2)
    )
    assert collect_rows(monthly_df) == [
        (date(2020, 11, 1), "Paid Search", 5.0, 1, 20.0, 1, 4.0, 5.0)
    ]
