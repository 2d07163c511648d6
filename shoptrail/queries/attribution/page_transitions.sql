-- The moves of all sessions from a page to the next one. The last leads to '?purchase' or '?exit'.
WITH timed AS (
    SELECT *, min(event_ts) FILTER (event_name = 'purchase') OVER (PARTITION BY session_key) AS bought_ts
    FROM $stg_events
    WHERE session_key IS NOT NULL
), views AS (
    SELECT DISTINCT session_key, event_ts, bought_ts, regexp_extract(page_location, '^[^?#]*') AS page
    FROM timed
    WHERE event_name = 'page_view' AND page_location IS NOT NULL AND event_ts <= ifnull(bought_ts, event_ts)
)
SELECT page AS state, next_state, count(*) AS moves
FROM (
    SELECT
        page,
        lead(page, 1, if(bought_ts IS NULL, '?exit', '?purchase'))
            OVER (PARTITION BY session_key ORDER BY event_ts, page) AS next_state
    FROM views
)
GROUP BY ALL
