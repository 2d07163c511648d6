WITH unseen AS (
    SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id FROM late_events
    EXCEPT
    SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id FROM web_events
)
SELECT
    event_date,
    count(*) FILTER (origin = 'export') AS existing_rows,
    count(*) FILTER (origin = 'unseen') AS inserted_rows,
    count(*) FILTER (origin = 'late') - inserted_rows AS skipped_rows,
    existing_rows + inserted_rows AS stored_rows
FROM (
    SELECT event_date, 'export' AS origin FROM web_events
    UNION ALL SELECT event_date, 'late' FROM late_events
    UNION ALL SELECT event_date, 'unseen' FROM unseen
)
GROUP BY event_date
