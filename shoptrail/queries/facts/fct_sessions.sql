SELECT *
FROM $session_rollup
JOIN $session_order_totals USING (session_key, has_purchase)
JOIN (SELECT session_key, user_type FROM $classify_user_type) USING (session_key)
JOIN $session_first_touch USING (session_key)
JOIN (SELECT session_key, acquisition_channel FROM $classify_channel) USING (session_key)
