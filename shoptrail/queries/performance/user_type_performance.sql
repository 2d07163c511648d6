SELECT
    user_type, sessions, users, purchase_sessions, transactions, revenue_usd,
    session_conversion_rate, average_order_value_usd
FROM $kpis_by_grain
WHERE grain = 'user type'
