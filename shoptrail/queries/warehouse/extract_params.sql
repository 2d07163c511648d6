SELECT
    event_timestamp, event_name, user_pseudo_id,
    ga_session_id, ga_session_number, session_engaged, engagement_time_msec, page_location, page_referrer
FROM $typed_events
