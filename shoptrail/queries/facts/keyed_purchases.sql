-- Staged purchases with their order key, which is null if a piece of it is.
SELECT
    *,
    if(transaction_id IS NULL, session_key || '|purchase-session-fallback', user_pseudo_id || '|tx|' || transaction_id)
        AS order_key
FROM $stg_events
WHERE event_name = 'purchase'
