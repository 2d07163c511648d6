-- Each session once for every saved filter that it passes.
SELECT filter_id, session.*
FROM dashboard_filters
JOIN $fct_sessions AS session
    ON session_date BETWEEN ifnull(start_date, session_date) AND ifnull(end_date, session_date)
    AND (ifnull(len(channels), 0) = 0 OR list_contains(channels, acquisition_channel))
    AND (ifnull(len(devices), 0) = 0 OR list_contains(devices, device_category))
    AND (ifnull(len(countries), 0) = 0 OR list_contains(countries, country))
    AND (ifnull(len(user_types), 0) = 0 OR list_contains(user_types, user_type))
