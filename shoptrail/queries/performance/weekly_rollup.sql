SELECT
    week_start, sessions, users, product_view_sessions, add_to_cart_sessions, checkout_sessions, purchase_sessions,
    transactions, revenue_usd, session_conversion_rate, average_order_value_usd
FROM $kpis_by_grain
WHERE grain = 'week'
