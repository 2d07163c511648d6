SELECT
    filter_id,
    count(session_key) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    ifnull(sum(transaction_count), 0)::BIGINT AS transactions,
    ifnull(sum(session_revenue_usd), 0) AS revenue_usd,
    avg(has_purchase) AS session_conversion_rate,
    sum(has_add_to_cart) / nullif(sum(has_product_view), 0) AS add_to_cart_rate,
    avg(1 - has_purchase) FILTER (has_add_to_cart = 1) AS cart_abandonment_rate,
    avg(has_purchase) FILTER (has_begin_checkout = 1) AS checkout_completion_rate,
    revenue_usd / nullif(transactions, 0) AS average_order_value_usd
FROM dashboard_filters
LEFT JOIN $filtered_sessions USING (filter_id)
GROUP BY filter_id
