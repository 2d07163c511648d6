SELECT
    week_start, sessions, revenue_usd, session_conversion_rate, COLUMNS('week_over_week'),
    nullif(count(order_key), 0) AS governed_orders,
    governed_orders - count(nullif(order_revenue_usd, 0)) AS zero_revenue_orders,
    zero_revenue_orders / governed_orders AS zero_revenue_order_rate
FROM (FROM $mart_weekly_executive ORDER BY week_start OFFSET 1)
LEFT JOIN $govern_orders ON order_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
