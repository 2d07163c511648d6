SELECT DISTINCT ON (order_key)
    order_key, order_revenue_usd, acquisition_channel, own.session_channel,
    earlier.session_key AS attributed_session_key,
    ifnull(earlier.session_channel, 'Direct') AS last_non_direct_channel
FROM $fct_orders AS o
JOIN $session_channels AS own ON own.session_key = o.session_key
LEFT JOIN $session_channels AS earlier
    ON earlier.user_pseudo_id = o.user_pseudo_id AND earlier.session_channel != 'Direct'
    AND earlier.session_start_ts BETWEEN order_ts - INTERVAL 720 HOURS AND order_ts
ORDER BY earlier.session_start_ts DESC, earlier.session_key DESC
