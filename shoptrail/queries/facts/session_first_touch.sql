SELECT session_key, if(COLUMNS(* EXCLUDE (session_key)) != '', COLUMNS(* EXCLUDE (session_key)), '(not set)')
FROM (
    SELECT DISTINCT ON (session_key)
        session_key, COLUMNS('^acquisition_'), device_category, operating_system, browser, country, region
    FROM $stg_events
    WHERE session_key IS NOT NULL
    ORDER BY
        event_ts, event_bundle_sequence_id NULLS FIRST, acquisition_source NULLS FIRST,
        acquisition_medium NULLS FIRST, acquisition_campaign NULLS FIRST, device_category NULLS FIRST,
        operating_system NULLS FIRST, browser NULLS FIRST, country NULLS FIRST, region NULLS FIRST
)
