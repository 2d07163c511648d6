WITH lines AS (FROM $govern_item_purchases WHERE event_name = 'purchase' AND order_key IS NOT NULL)
SELECT
    order_key, order_revenue_usd, item_quantity,
    count(item_offset) AS line_count,
    ifnull(sum(quantity), 0)::BIGINT AS line_quantity,
    ifnull(sum(item_revenue_in_usd), 0) AS line_revenue_usd,
    CASE
        WHEN count(order_ts) = 0 THEN 'no_order'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN abs(ifnull(order_revenue_usd, 0) - line_revenue_usd) > 0.01 THEN 'revenue_differs'
        WHEN ifnull(item_quantity, 0) != line_quantity THEN 'quantity_differs'
        ELSE 'matched'
    END AS outcome
FROM $govern_orders FULL JOIN lines USING (order_key)
GROUP BY order_key, order_revenue_usd, item_quantity
