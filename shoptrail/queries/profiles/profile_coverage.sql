SELECT
    min(day) AS min_event_date, max(day) AS max_event_date, count(DISTINCT day) AS day_count,
    count(*) AS event_count, count(DISTINCT user_pseudo_id) AS pseudonymous_users,
    count(DISTINCT session_key) AS sessions_with_id
FROM $window_events
