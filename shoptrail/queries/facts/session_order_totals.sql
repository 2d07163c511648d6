SELECT
    session_key, has_purchase,
    count(order_key) AS transaction_count, ifnull(sum(order_revenue_usd), 0) AS session_revenue_usd
FROM $session_rollup LEFT JOIN $govern_orders USING (session_key)
GROUP BY ALL
