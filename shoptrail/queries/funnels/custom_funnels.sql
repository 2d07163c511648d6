WITH RECURSIVE steps AS (
    SELECT funnel_name, unnest(range(1, len(stages) + 1)) AS stage_order, unnest(stages) AS event_name
    FROM funnel_specs
), matches AS (
    SELECT funnel_name, stage_order, session_key, event_ts
    FROM steps JOIN $stg_events USING (event_name)
    WHERE session_key IS NOT NULL
), reached AS (
    SELECT funnel_name, stage_order, session_key, min(event_ts) AS reached_ts
    FROM matches
    WHERE stage_order = 1
    GROUP BY ALL
    UNION ALL
    SELECT funnel_name, matches.stage_order, session_key, min(event_ts)
    FROM reached JOIN matches USING (funnel_name, session_key)
    WHERE matches.stage_order = reached.stage_order + 1 AND event_ts >= reached_ts
    GROUP BY ALL
)
SELECT
    funnel_name, stage_order, event_name,
    count(session_key) AS sessions,
    lag(sessions) OVER in_order - sessions AS step_dropoff_sessions,
    sessions / nullif(lag(sessions) OVER in_order, 0) AS step_conversion_rate
FROM steps LEFT JOIN reached USING (funnel_name, stage_order)
GROUP BY funnel_name, stage_order, event_name
WINDOW in_order AS (PARTITION BY funnel_name ORDER BY stage_order)
