SELECT
    week_start,
    revenue_usd / nullif(lag(revenue_usd) OVER weeks, 0) - 1 AS revenue_change,
    transactions / nullif(lag(transactions) OVER weeks, 0) - 1 AS transactions_change,
    session_conversion_rate / nullif(lag(session_conversion_rate) OVER weeks, 0) - 1 AS conversion_change,
    average_order_value_usd / nullif(lag(average_order_value_usd) OVER weeks, 0) - 1 AS average_order_value_change,
    sessions / lag(sessions) OVER weeks - 1 AS sessions_change
FROM $weekly_rollup
WINDOW weeks AS (ORDER BY week_start)
