-- Sessions with the channel of their own origin.
WITH tagged AS (
    SELECT
        session_key, event_ts,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'source']) AS source,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'medium']) AS medium
    FROM $window_events
), origins AS (
    SELECT DISTINCT ON (session_key) * FROM tagged WHERE source != '' ORDER BY event_ts, source, medium NULLS FIRST
)
SELECT
    session_key, user_pseudo_id, session_start_ts, has_purchase,
    ifnull(arg_min(channel, precedence), 'Direct') AS session_channel
FROM $session_rollup
LEFT JOIN origins USING (session_key)
LEFT JOIN $standard_channel_patterns
    ON regexp_full_match(lower(source), source_pattern, 's')
    AND regexp_full_match(lower(ifnull(medium, '(not set)')), medium_pattern, 's')
GROUP BY ALL
