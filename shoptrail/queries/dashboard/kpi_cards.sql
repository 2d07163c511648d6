SELECT revenue_usd, sessions, session_conversion_rate, average_order_value_usd FROM $kpis_by_grain WHERE grain = 'all'
