SELECT
    count(*) AS purchase_event_count,
    count(*) FILTER (transaction_id IS NULL) AS purchases_without_usable_transaction_id,
    count(DISTINCT order_key) FILTER (transaction_id IS NOT NULL) AS distinct_customer_transaction_ids,
    count(DISTINCT order_key) AS governed_order_keys,
    sum(ifnull(purchase_revenue_usd, 0)) AS purchase_event_revenue_usd,
    count(*) FILTER (purchase_revenue_usd IS NULL) AS purchases_missing_revenue,
    count(*) FILTER (purchase_revenue_usd < 0) AS purchases_with_negative_revenue,
    purchase_event_count - governed_order_keys AS duplicate_purchase_event_rows
FROM $keyed_purchases
