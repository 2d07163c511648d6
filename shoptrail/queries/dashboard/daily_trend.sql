WITH days AS (
    SELECT
        session_date, count(*) AS sessions, sum(has_purchase)::BIGINT AS purchase_sessions,
        sum(session_revenue_usd) AS revenue_usd, purchase_sessions / sessions AS session_conversion_rate
    FROM $fct_sessions
    GROUP BY session_date
)
SELECT
    days.*,
    avg(recent.revenue_usd) AS revenue_seven_day_average,
    sum(recent.purchase_sessions) / sum(recent.sessions) AS conversion_seven_day_rate
FROM days JOIN days AS recent ON days.session_date - recent.session_date BETWEEN 0 AND 6
GROUP BY ALL
