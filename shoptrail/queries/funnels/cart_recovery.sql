SELECT DISTINCT ON (s.session_key)
    s.session_key, s.user_pseudo_id, session_end_ts, order_key, order_revenue_usd,
    (epoch_us(order_ts) - epoch_us(session_end_ts)) / 3600e6 AS hours_to_order
FROM $session_rollup AS s
LEFT JOIN $govern_orders AS o
    ON o.user_pseudo_id = s.user_pseudo_id
    AND order_ts > session_end_ts AND order_ts <= session_end_ts + INTERVAL 168 HOURS
WHERE has_add_to_cart = 1 AND has_purchase = 0
ORDER BY order_ts, order_key
