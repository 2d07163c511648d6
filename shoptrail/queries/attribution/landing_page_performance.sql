WITH landings AS (
    SELECT DISTINCT ON (session_key) session_key, regexp_extract(page_location, '^[^?#]*') AS page
    FROM $stg_events
    WHERE event_name = 'page_view' AND page_location IS NOT NULL
    ORDER BY event_ts, page_location
)
SELECT
    if(page != '', page, '(not set)') AS landing_page, acquisition_channel,
    count(*) AS sessions,
    sum(is_engaged_session)::BIGINT AS engaged_sessions,
    sum(has_purchase)::BIGINT AS purchase_sessions,
    sum(session_revenue_usd) AS revenue_usd,
    engaged_sessions / sessions AS engagement_rate,
    purchase_sessions / sessions AS session_conversion_rate
FROM $fct_sessions LEFT JOIN landings USING (session_key)
GROUP BY landing_page, acquisition_channel
