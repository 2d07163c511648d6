SELECT
    count(*) AS event_count,
    event_count - count(user_pseudo_id) AS events_missing_user_pseudo_id,
    event_count - count(ga_session_id) AS events_missing_ga_session_id,
    event_count - count(nullif(acquisition_source, '')) AS events_missing_acquisition_source,
    event_count - count(nullif(acquisition_medium, '')) AS events_missing_acquisition_medium,
    event_count - count(nullif(device_category, '')) AS events_missing_device_category,
    event_count - count(nullif(country, '')) AS events_missing_country
FROM $stg_events
