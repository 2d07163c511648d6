WITH carts AS (
    SELECT
        session_key, user_pseudo_id, max(event_ts) AS last_cart_ts, count(*) AS cart_events,
        max(event_ts) + INTERVAL 60 MINUTES AS due_ts
    FROM $stg_events
    WHERE event_name = 'add_to_cart' AND session_key IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM carts
WHERE due_ts < (SELECT max(event_ts) FROM $stg_events)
    AND NOT EXISTS (
        FROM $keyed_purchases AS p
        WHERE p.user_pseudo_id = carts.user_pseudo_id AND p.event_ts BETWEEN last_cart_ts AND due_ts
    )
