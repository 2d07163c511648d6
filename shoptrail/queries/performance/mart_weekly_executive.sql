SELECT
    this.*,
    prior.sessions AS previous_week_sessions,
    prior.revenue_usd AS previous_week_revenue_usd,
    prior.session_conversion_rate AS previous_week_conversion_rate,
    (this.revenue_usd - prior.revenue_usd) / nullif(prior.revenue_usd, 0) AS revenue_week_over_week_change,
    this.session_conversion_rate - prior.session_conversion_rate AS conversion_week_over_week_point_change,
    (
        SELECT list_avg(arg_max(recent.revenue_usd, recent.week_start, 4))
        FROM $weekly_rollup AS recent
        WHERE recent.week_start <= this.week_start
    ) AS revenue_four_week_moving_average
FROM $weekly_rollup AS this
ASOF LEFT JOIN $weekly_rollup AS prior ON this.week_start > prior.week_start
