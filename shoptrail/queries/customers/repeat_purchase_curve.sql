WITH spans AS (
    SELECT
        ifnull(second_observed_purchase_date, DATE '2021-01-31') - first_observed_purchase_date AS days,
        transaction_count > 1 AS returned
    FROM $mart_customer_summary
), steps AS (
    SELECT
        days AS days_since_first_purchase,
        (SELECT count(*) FROM spans AS other WHERE other.days >= own.days) AS waiting_purchasers,
        count(*) FILTER (returned) AS second_purchases
    FROM spans AS own
    GROUP BY days
)
SELECT
    *,
    1 - product((waiting_purchasers - second_purchases) / waiting_purchasers)
        OVER (ORDER BY days_since_first_purchase) AS repeat_rate
FROM steps
