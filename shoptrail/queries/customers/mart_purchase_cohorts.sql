WITH placed AS (
    SELECT
        *,
        date_trunc('month', order_date)::DATE AS purchase_month,
        min(purchase_month) OVER (PARTITION BY user_pseudo_id) AS cohort_month
    FROM $govern_orders
)
SELECT
    cohort_month, purchase_month,
    datediff('month', cohort_month, purchase_month) AS months_since_first_purchase,
    count(DISTINCT user_pseudo_id) AS active_purchasers,
    count(order_key) AS transactions,
    ifnull(sum(order_revenue_usd), 0) AS revenue_usd,
    any_value(members) AS cohort_purchasers,
    active_purchasers / cohort_purchasers AS observed_purchaser_retention_rate,
    revenue_usd / active_purchasers AS revenue_per_active_purchaser_usd
FROM (SELECT *, count(DISTINCT user_pseudo_id) OVER (PARTITION BY cohort_month) AS members FROM placed)
GROUP BY cohort_month, purchase_month
