WITH users AS (
    SELECT
        user_pseudo_id,
        min(event_ts) FILTER (event_name = 'view_item') AS view_ts,
        list(event_ts) FILTER (event_name = 'add_to_cart') AS carts,
        list(event_ts) FILTER (event_name = 'begin_checkout') AS checkouts,
        list(event_ts) FILTER (event_name = 'purchase') AS purchases
    FROM $stg_events
    GROUP BY user_pseudo_id
), best AS (
    SELECT user_pseudo_id, max(list_count([view_ts, cart_ts, checkout_ts, purchase_ts])) AS stages
    FROM $funnel_paths JOIN $session_rollup USING (session_key)
    GROUP BY ALL
)
SELECT
    user_pseudo_id, view_ts, cart_ts, checkout_ts, purchase_ts,
    list_count([view_ts, cart_ts, checkout_ts, purchase_ts]) AS stages_reached,
    ifnull(stages, 0) AS best_session_stages
FROM users LEFT JOIN best USING (user_pseudo_id),
LATERAL (SELECT list_min([t FOR t IN carts IF t >= view_ts]) AS cart_ts),
LATERAL (SELECT list_min([t FOR t IN checkouts IF t >= cart_ts]) AS checkout_ts),
LATERAL (SELECT list_min([t FOR t IN purchases IF t >= checkout_ts]) AS purchase_ts)
WHERE user_pseudo_id IS NOT NULL AND view_ts IS NOT NULL
