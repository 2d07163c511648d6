SELECT
    acquisition_channel, sessions, users, purchase_sessions, transactions, revenue_usd,
    session_conversion_rate, average_order_value_usd, revenue_per_session_usd
FROM $kpis_by_grain
WHERE grain = 'channel'
