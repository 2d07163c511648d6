-- The export and every late event.
FROM main.web_events UNION ALL SELECT * EXCLUDE (delivered_at) FROM late_events
