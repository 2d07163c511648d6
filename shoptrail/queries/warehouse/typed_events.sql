-- Every raw event with its standard parameters. Of several values under one key, the greatest counts.
SELECT
    *,
    user_pseudo_id || '.' || ga_session_id AS session_key,
    coalesce(
        engaged_number,
        CASE WHEN regexp_full_match(engaged_text, '\s*[+-]?[0-9]+\s*') THEN try_cast(engaged_text AS BIGINT) END
    ) AS session_engaged
FROM (
    SELECT
        *,
        make_timestamp(event_timestamp) AS event_ts,
        CASE WHEN ecommerce.transaction_id NOT IN ('', '(not set)') THEN ecommerce.transaction_id END
            AS transaction_id,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS ga_session_id,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_number']) AS ga_session_number,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'session_engaged']) AS engaged_number,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'session_engaged']) AS engaged_text,
        list_max([p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'])
            AS engagement_time_msec,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'page_location']) AS page_location,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'page_referrer']) AS page_referrer
    FROM web_events
)
