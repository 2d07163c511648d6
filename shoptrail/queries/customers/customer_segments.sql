SELECT
    customer_segment,
    count(user_pseudo_id) AS purchasers,
    sum(transaction_count)::BIGINT AS transactions,
    fsum(observed_revenue_usd) AS observed_revenue_usd,
    favg(average_order_value_usd) AS unweighted_customer_average_order_value_usd,
    quantile_disc(days_to_second_observed_purchase, 0.5) AS median_days_to_second_observed_purchase
FROM $mart_customer_summary
GROUP BY ALL
