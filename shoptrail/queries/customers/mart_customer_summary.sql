SELECT
    user_pseudo_id,
    list_min(dates) AS first_observed_purchase_date,
    list_max(dates) AS last_observed_purchase_date,
    len(dates) AS transaction_count,
    ifnull(list_sum(amounts), 0) AS observed_revenue_usd,
    list_avg(amounts) AS average_order_value_usd,
    dates[2] AS second_observed_purchase_date,
    len(list_distinct([last_day(d) FOR d IN dates])) AS active_purchase_months,
    dates[2] IS NOT NULL AS is_repeat_purchaser,
    dates[2] - list_min(dates) AS days_to_second_observed_purchase,
    list_max(dates) - list_min(dates) AS observed_customer_span_days,
    ['One-time Purchaser', 'Repeat Purchaser (2-3)', 'Loyal Purchaser (4+)'][least(len(dates) // 2 + 1, 3)]
        AS customer_segment
FROM (
    SELECT user_pseudo_id, list(order_date ORDER BY order_ts, order_key) AS dates, list(order_revenue_usd) AS amounts
    FROM $govern_orders
    GROUP BY ALL
)
