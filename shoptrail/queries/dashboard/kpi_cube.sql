SELECT
    date_trunc('week', session_date)::DATE AS week_start, acquisition_channel, device_category, country, user_type,
    count(session_key) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    sum(has_purchase)::BIGINT AS purchase_sessions,
    sum(transaction_count)::BIGINT AS transactions,
    sum(session_revenue_usd) AS revenue_usd,
    purchase_sessions / sessions AS session_conversion_rate,
    revenue_usd / nullif(transactions, 0) AS average_order_value_usd
FROM $fct_sessions
GROUP BY CUBE (week_start, acquisition_channel, device_category, country, user_type)
HAVING sessions > 0
