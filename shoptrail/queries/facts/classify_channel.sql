SELECT session_key, acquisition_source, acquisition_medium, arg_min(channel, precedence) AS acquisition_channel
FROM $session_first_touch
JOIN $standard_channel_patterns
    ON regexp_full_match(lower(acquisition_source), source_pattern, 's')
    AND regexp_full_match(lower(acquisition_medium), medium_pattern, 's')
GROUP BY ALL
