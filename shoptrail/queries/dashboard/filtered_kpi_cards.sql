WITH weeks AS (
    SELECT
        filter_id,
        date_trunc('week', session_date)::DATE AS week_start,
        row_number() OVER (PARTITION BY filter_id ORDER BY week_start DESC) AS recency,
        MAP {
            'revenue_usd': sum(session_revenue_usd),
            'transactions': sum(transaction_count),
            'session_conversion_rate': avg(has_purchase),
            'average_order_value_usd': sum(session_revenue_usd) / nullif(sum(transaction_count), 0),
            'sessions': count(*)
        } AS cards
    FROM $filtered_sessions
    GROUP BY filter_id, week_start
), totals AS (
    FROM (
        SELECT filter_id, revenue_usd, transactions::DOUBLE AS transactions, session_conversion_rate,
            average_order_value_usd, sessions::DOUBLE AS sessions
        FROM $filtered_kpis
    ) UNPIVOT INCLUDE NULLS (card_value FOR card IN (COLUMNS(* EXCLUDE (filter_id))))
)
SELECT
    filter_id, card, card_value, latest.week_start, previous.week_start AS previous_week_start,
    latest.cards[card] AS week_value,
    previous.cards[card] AS previous_week_value,
    week_value / nullif(previous_week_value, 0) - 1 AS week_change
FROM totals
LEFT JOIN (FROM weeks WHERE recency = 1) AS latest USING (filter_id)
LEFT JOIN (FROM weeks WHERE recency = 2) AS previous USING (filter_id)
