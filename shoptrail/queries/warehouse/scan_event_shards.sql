SELECT
    day AS event_date,
    count(*) AS event_count,
    sum(ifnull(len(event_params), 0))::BIGINT AS parameter_entries,
    sum(ifnull(len(items), 0))::BIGINT AS item_entries,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts
FROM $window_events
GROUP BY day
