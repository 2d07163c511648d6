SELECT
    filter_id, item_id,
    count(DISTINCT user_pseudo_id) FILTER (viewed) AS product_view_users,
    count(DISTINCT user_pseudo_id) FILTER (carted) AS add_to_cart_users,
    count(DISTINCT user_pseudo_id) FILTER (bought) AS purchasing_users,
    add_to_cart_users / nullif(product_view_users, 0) AS view_to_cart_rate,
    purchasing_users / nullif(product_view_users, 0) AS purchase_rate
FROM dashboard_filters
JOIN $labelled_items
    ON event_date BETWEEN ifnull(start_date, event_date) AND ifnull(end_date, event_date)
    AND (ifnull(len(item_categories), 0) = 0 OR list_contains(item_categories, item_category))
WHERE viewed OR carted OR bought
GROUP BY filter_id, item_id
