SELECT
    ['One-time Purchaser', 'Repeat Purchaser (2-3)', 'Loyal Purchaser (4+)'][least(placed // 2 + 1, 3)]
        AS customer_segment,
    count(*) AS customers,
    sum(buying_browsers)::BIGINT AS purchasing_browsers,
    count(*) FILTER (buying_browsers > 1) AS multi_browser_customers,
    sum(placed)::BIGINT AS transactions,
    ifnull(sum(spent), 0) AS observed_revenue_usd
FROM (
    SELECT count(DISTINCT user_pseudo_id) AS buying_browsers, count(*) AS placed, sum(order_revenue_usd) AS spent
    FROM $govern_orders LEFT JOIN $stitch_identities USING (user_pseudo_id)
    GROUP BY ifnull('account ' || customer_id, 'browser ' || user_pseudo_id)
)
GROUP BY ALL
