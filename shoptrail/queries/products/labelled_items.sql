-- Merged item events with placeholders for missing product fields, and what each row adds to sales.
SELECT
    event_date, event_name, user_pseudo_id, session_key,
    if(item_id != '', item_id, '(not set)') AS item_id,
    if(item_name != '', item_name, '(not set)') AS item_name,
    if(item_brand != '', item_brand, '(not set)') AS item_brand,
    if(item_category != '', item_category, '(not set)') AS item_category,
    if(item_category2 != '', item_category2, '(not set)') AS item_category2,
    event_name = 'view_item' AS viewed, event_name = 'add_to_cart' AS carted, event_name = 'purchase' AS bought,
    if(bought, quantity, 0) AS units,
    if(bought, ifnull(item_revenue_in_usd, 0), 0) AS sales
FROM $govern_item_purchases
