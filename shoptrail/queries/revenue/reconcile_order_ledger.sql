WITH booked AS (
    SELECT *
    FROM order_ledger
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, entry_id DESC) = 1
        AND make_timestamp(min(epoch_us(changed_at)) OVER (PARTITION BY order_id))::DATE
            BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
), tracked AS (
    SELECT order_key, user_pseudo_id, transaction_id, net.order_revenue_usd, net.refunded_usd
    FROM $govern_orders JOIN $net_revenue_after_refunds AS net USING (order_key)
)
SELECT
    order_key, order_id,
    order_revenue_usd AS tracked_revenue_usd, tracked.refunded_usd AS tracked_refunded_usd,
    amount_usd::DOUBLE AS ledger_amount_usd, booked.refunded_usd::DOUBLE AS ledger_refunded_usd,
    CASE
        WHEN order_key IS NULL THEN 'ledger_only'
        WHEN order_id IS NULL THEN 'tracking_only'
        WHEN order_status = 'cancelled' THEN 'cancelled'
        WHEN abs(ifnull(tracked_revenue_usd, 0) - ifnull(ledger_amount_usd, 0)) > 0.005 THEN 'amount_differs'
        WHEN abs(tracked_refunded_usd - ifnull(ledger_refunded_usd, 0)) > 0.005 THEN 'refund_differs'
        ELSE 'matched'
    END AS outcome
FROM tracked FULL JOIN booked USING (user_pseudo_id, transaction_id)
