WITH refunds AS (
    SELECT *, sum(refund_value_usd) OVER (PARTITION BY user_pseudo_id, transaction_id) AS order_total
    FROM (
        SELECT DISTINCT user_pseudo_id, transaction_id, event_ts, refund_value_usd
        FROM $stg_events
        WHERE event_name = 'refund'
    )
)
SELECT
    CASE WHEN user_pseudo_id IS NULL THEN 'no_user'
         WHEN transaction_id IS NULL THEN 'no_transaction_id'
         WHEN order_key IS NULL THEN 'unknown_order'
         WHEN ifnull(order_total, 0) > ifnull(order_revenue_usd, 0) + 0.005 THEN 'exceeds_order'
         ELSE 'matched' END AS outcome,
    count(*) AS refund_count,
    sum(ifnull(refund_value_usd, 0)) AS refunded_usd
FROM refunds
LEFT JOIN $govern_orders USING (user_pseudo_id, transaction_id)
GROUP BY outcome
