WITH listed AS (
    SELECT breakdown, segment, transaction_count, session_revenue_usd AS amount
    FROM (UNPIVOT $fct_sessions ON user_type, acquisition_channel, device_category INTO NAME breakdown VALUE segment)
    UNION ALL
    SELECT 'customer_segment', customer_segment, transaction_count, observed_revenue_usd FROM $mart_customer_summary
)
SELECT
    breakdown, segment,
    count(*) AS members, sum(transaction_count)::BIGINT AS transactions, sum(amount) AS revenue_usd,
    members / sum(members) OVER whole AS member_share,
    transactions / nullif(sum(transactions) OVER whole, 0) AS transaction_share,
    revenue_usd / nullif(sum(revenue_usd) OVER whole, 0) AS revenue_share
FROM listed
GROUP BY breakdown, segment
WINDOW whole AS (PARTITION BY breakdown)
