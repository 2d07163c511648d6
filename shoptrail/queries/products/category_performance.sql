SELECT
    item_category, item_category2,
    count(DISTINCT session_key) FILTER (viewed) AS product_view_sessions,
    count(DISTINCT session_key) FILTER (carted) AS add_to_cart_sessions,
    count(DISTINCT session_key) FILTER (bought) AS purchase_sessions,
    count(DISTINCT user_pseudo_id) FILTER (bought) AS purchasing_users,
    sum(units)::BIGINT AS units_purchased,
    sum(sales) AS item_revenue_usd
FROM $labelled_items
WHERE viewed OR carted OR bought
GROUP BY ROLLUP (item_category, item_category2)
HAVING count(*) > 0
