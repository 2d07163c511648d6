SELECT
    sheet, row_number() OVER (PARTITION BY sheet ORDER BY place, point_label) AS point_position,
    point_label, point_value
FROM (
    SELECT 'Weekly Revenue' AS sheet, week_start::VARCHAR AS point_label, revenue_usd AS point_value, 0 AS place
    FROM $weekly_trend
    UNION ALL SELECT 'Weekly Conversion', week_start::VARCHAR, session_conversion_rate, 0 FROM $weekly_trend
    UNION ALL SELECT 'Conversion Funnel', stage, sessions, stage_order FROM $ordered_funnel
    UNION ALL SELECT 'Channel Performance', acquisition_channel, revenue_usd, -revenue_usd FROM $channel_performance
    UNION ALL SELECT 'Customer Segment', user_type, revenue_usd, -revenue_usd FROM $user_type_performance
)
