SELECT
    user_pseudo_id,
    DATE '2021-02-01' - last_observed_purchase_date AS recency_days,
    transaction_count AS frequency,
    observed_revenue_usd AS monetary_usd,
    1 + 5 * (rank() OVER (ORDER BY last_observed_purchase_date) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY round(observed_revenue_usd, 2)) - 1) // count(*) OVER () AS monetary_score
FROM $mart_customer_summary
