-- The moves of all journeys between the states start, a channel, conversion and loss.
WITH numbered AS (
    SELECT *, sum(has_purchase) OVER (PARTITION BY user_pseudo_id ORDER BY session_start_ts, session_key)
        - has_purchase AS journey
    FROM $session_channels
), journeys AS (
    SELECT
        ['start'] || list(session_channel ORDER BY session_start_ts, session_key)
            || [if(max(has_purchase) = 1, 'conversion', 'loss')] AS states
    FROM numbered
    GROUP BY user_pseudo_id, journey
)
SELECT state, next_state, count(*) AS moves
FROM (SELECT unnest(states[:-2]) AS state, unnest(states[2:]) AS next_state FROM journeys)
GROUP BY ALL
