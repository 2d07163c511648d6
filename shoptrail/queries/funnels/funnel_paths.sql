SELECT session_key, view_ts, cart_ts, checkout_ts, list_min([t FOR t IN purchases IF t >= checkout_ts]) AS purchase_ts
FROM (
    SELECT
        session_key,
        min(event_ts) FILTER (event_name = 'view_item') AS view_ts,
        list(event_ts) FILTER (event_name = 'add_to_cart') AS carts,
        list(event_ts) FILTER (event_name = 'begin_checkout') AS checkouts,
        list(event_ts) FILTER (event_name = 'purchase') AS purchases
    FROM $stg_events
    GROUP BY session_key
),
LATERAL (SELECT list_min([t FOR t IN carts IF t >= view_ts]) AS cart_ts),
LATERAL (SELECT list_min([t FOR t IN checkouts IF t >= cart_ts]) AS checkout_ts)
WHERE session_key IS NOT NULL AND view_ts IS NOT NULL
