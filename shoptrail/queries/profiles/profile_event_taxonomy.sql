SELECT event_name, count(*) AS event_count, count(DISTINCT user_pseudo_id) AS users
FROM $window_events
GROUP BY ALL
