WITH reports AS (
    SELECT DISTINCT ON (ad_id, spend_date) spend_date, cost_usd, channel
    FROM ad_spend
    JOIN $standard_channel_patterns
        ON regexp_full_match(lower(ifnull(ad_source, '(not set)')), source_pattern, 's')
        AND regexp_full_match(lower(ifnull(ad_medium, '(not set)')), medium_pattern, 's')
    WHERE spend_date BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
    ORDER BY reported_at DESC, precedence
), costs AS (
    SELECT date_trunc('month', spend_date)::DATE AS month_start, channel AS acquisition_channel, sum(cost_usd) AS cost
    FROM reports
    GROUP BY ALL
), sales AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM $fct_orders
)
SELECT
    month_start, acquisition_channel,
    ifnull(any_value(cost), 0)::DOUBLE AS spend_usd,
    count(order_key) AS transactions,
    ifnull(sum(order_revenue_usd), 0) AS revenue_usd,
    count(*) FILTER (order_number_observed = 1) AS new_purchasers,
    revenue_usd / nullif(spend_usd, 0) AS return_on_spend,
    spend_usd / nullif(new_purchasers, 0) AS acquisition_cost_usd
FROM costs FULL JOIN sales USING (month_start, acquisition_channel)
GROUP BY month_start, acquisition_channel
