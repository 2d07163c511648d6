SELECT
    date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'view_item') AS view_item_events,
    count(*) FILTER (event_name = 'add_to_cart') AS add_to_cart_events,
    count(*) FILTER (event_name = 'begin_checkout') AS begin_checkout_events,
    count(*) FILTER (event_name = 'purchase') AS purchase_events,
    count(*) FILTER (event_name = 'purchase' AND ifnull(ecommerce.purchase_revenue_in_usd, 0) = 0)
        AS zero_revenue_purchase_events
FROM web_events
GROUP BY ALL
