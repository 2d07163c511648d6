SELECT
    device_category, sessions, users, product_view_sessions, add_to_cart_sessions, purchase_sessions, revenue_usd,
    add_to_cart_rate, session_conversion_rate, revenue_per_session_usd
FROM $kpis_by_grain
WHERE grain = 'device'
