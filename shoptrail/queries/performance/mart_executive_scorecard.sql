SELECT
    (SELECT min(session_date) FROM $session_rollup) AS min_session_date,
    (SELECT max(session_date) FROM $session_rollup) AS max_session_date,
    sessions, users, product_view_sessions, add_to_cart_sessions, checkout_sessions, purchase_sessions,
    abandoned_cart_sessions, checkout_and_purchase_sessions, transactions, revenue_usd,
    (SELECT count(*) FROM $sequence_orders WHERE order_number_observed = 1) AS purchasers,
    (SELECT count(*) FROM $sequence_orders WHERE order_number_observed = 2) AS repeat_purchasers,
    (SELECT quantile_disc(days_to_second_observed_purchase, 0.5) FROM $mart_customer_summary)
        AS median_days_to_second_observed_purchase,
    product_view_rate, add_to_cart_rate, cart_abandonment_rate, checkout_completion_rate,
    session_conversion_rate, average_order_value_usd,
    (SELECT avg(is_repeat_purchaser::DOUBLE) FROM $mart_customer_summary) AS observed_repeat_purchase_rate
FROM $kpis_by_grain
WHERE grain = 'all'
