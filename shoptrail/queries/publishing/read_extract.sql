SELECT
    item_name, item_id, item_brand, item_category, item_category2, event_date,
    purchase_sessions, units_purchased, item_revenue_usd, view_to_cart_rate
FROM $mart_product_performance
