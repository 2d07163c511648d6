WITH touches AS (
    SELECT user_pseudo_id, trim(regexp_replace(item_name, '[ \t\n\r\f]+', ' ', 'g'), ' ') AS name, event_name, event_ts
    FROM $govern_item_purchases
    WHERE user_pseudo_id IS NOT NULL AND name NOT IN ('', '(not set)')
), reasons AS (
    SELECT user_pseudo_id, name, event_ts, list_position(['add_to_cart', 'purchase', 'view_item'], event_name) AS reason
    FROM touches AS own
    WHERE reason IS NOT NULL AND NOT EXISTS (
        FROM touches AS later
        WHERE own.event_name = 'add_to_cart' AND later.event_name IN ('remove_from_cart', 'purchase')
            AND later.user_pseudo_id = own.user_pseudo_id AND later.name = own.name AND later.event_ts >= own.event_ts
    )
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, name ORDER BY reason, event_ts DESC) = 1
)
SELECT
    user_pseudo_id,
    name AS item_name,
    ['saved_cart', 'buy_again', 'recently_viewed'][reason] AS audience,
    event_ts AS last_ts,
    row_number() OVER (PARTITION BY user_pseudo_id, reason ORDER BY event_ts DESC, name) AS recency_rank
FROM reasons
