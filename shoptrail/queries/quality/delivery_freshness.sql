SELECT
    try_strptime(event_date, '%Y%m%d')::DATE AS event_date,
    count(*) - count(delay) AS on_time_rows,
    count(delay) AS late_rows,
    count(delay) / count(*) AS late_share,
    count(*) FILTER (delay > 72 * 3600e6) AS overdue_rows,
    max(delay) / 3600e6 AS max_delay_hours,
    make_timestamp(max(delivered)) AS last_delivered_at,
    100 * overdue_rows > count(*) AS needs_alert
FROM (
    SELECT event_date, epoch_us(delivered_at) AS delivered, delivered - event_timestamp AS delay FROM late_events
    UNION ALL SELECT event_date, NULL, NULL FROM web_events
)
WHERE regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
GROUP BY 1
