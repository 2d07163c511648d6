WITH weeks AS (
    SELECT
        date_trunc('week', session_date)::DATE AS week_start, acquisition_channel,
        count(*) AS n, sum(has_purchase)::BIGINT AS y, y / n AS p, least(y, n - y) AS rarer
    FROM $fct_sessions
    GROUP BY 1, 2
)
SELECT
    a.week_start, a.acquisition_channel, a.n AS sessions, a.y AS purchase_sessions,
    a.p - b.p AS conversion_change,
    conversion_change - 1.96 * sqrt(a.p * (1 - a.p) / a.n + b.p * (1 - b.p) / b.n) AS lower_95,
    2 * conversion_change - lower_95 AS upper_95,
    CASE WHEN a.rarer < 5 OR b.rarer < 5 THEN 'too_few'
         WHEN 0 BETWEEN lower_95 AND upper_95 THEN 'steady'
         ELSE if(conversion_change > 0, 'rose', 'fell') END AS verdict
FROM weeks AS a
JOIN weeks AS b ON a.acquisition_channel = b.acquisition_channel AND a.week_start = b.week_start + 7
