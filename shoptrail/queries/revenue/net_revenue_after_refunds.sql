WITH refunds AS (
    SELECT DISTINCT user_pseudo_id, transaction_id, event_ts, refund_value_usd
    FROM $stg_events
    WHERE event_name = 'refund'
)
SELECT
    order_key, order_date, order_revenue_usd,
    count(event_ts) AS refund_count,
    ifnull(sum(refund_value_usd), 0) AS refunded_usd,
    min(event_ts) AS first_refund_ts,
    ifnull(order_revenue_usd, 0) - refunded_usd AS net_revenue_usd
FROM $govern_orders LEFT JOIN refunds USING (user_pseudo_id, transaction_id)
GROUP BY order_key, order_date, order_revenue_usd
