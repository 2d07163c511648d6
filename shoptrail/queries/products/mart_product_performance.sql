SELECT
    event_date, COLUMNS('^item_'),
    count(*) FILTER (viewed) AS product_view_events,
    count(*) FILTER (carted) AS add_to_cart_events,
    count(*) FILTER (bought) AS purchase_item_events,
    count(DISTINCT session_key) FILTER (viewed) AS product_view_sessions,
    count(DISTINCT session_key) FILTER (carted) AS add_to_cart_sessions,
    count(DISTINCT session_key) FILTER (bought) AS purchase_sessions,
    count(DISTINCT user_pseudo_id) FILTER (viewed) AS product_view_users,
    count(DISTINCT user_pseudo_id) FILTER (carted) AS add_to_cart_users,
    count(DISTINCT user_pseudo_id) FILTER (bought) AS purchasing_users,
    sum(units)::BIGINT AS units_purchased,
    sum(sales) AS item_revenue_usd,
    add_to_cart_sessions / nullif(product_view_sessions, 0) AS view_to_cart_rate,
    purchase_sessions / nullif(product_view_sessions, 0) AS view_to_purchase_rate,
    purchase_sessions / nullif(add_to_cart_sessions, 0) AS cart_to_purchase_rate,
    item_revenue_usd / nullif(purchase_sessions, 0) AS revenue_per_purchasing_session_usd
FROM $labelled_items
GROUP BY ALL
