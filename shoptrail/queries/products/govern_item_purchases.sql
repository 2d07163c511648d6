WITH keyed AS (
    SELECT
        event_date, event_ts, event_name, user_pseudo_id, session_key,
        if(transaction_id IS NULL, session_key || '|purchase-session-fallback',
           user_pseudo_id || '|tx|' || transaction_id) AS order_key,
        item_offset, item_id, item_name, item_brand, item_category, item_category2, quantity, item_revenue_in_usd
    FROM $stg_item_events
), bought AS (
    FROM keyed WHERE event_name = 'purchase'
), context AS (
    SELECT DISTINCT ON (order_key, item_offset) * EXCLUDE (quantity, item_revenue_in_usd)
    FROM bought
    ORDER BY
        event_ts, user_pseudo_id NULLS FIRST, session_key NULLS FIRST, item_id NULLS FIRST, item_name NULLS FIRST,
        item_brand NULLS FIRST, item_category NULLS FIRST, item_category2 NULLS FIRST, event_date
)
FROM keyed WHERE event_name != 'purchase'
UNION ALL
SELECT context.*, max(quantity), max(item_revenue_in_usd)
FROM context
JOIN bought ON context.order_key IS NOT DISTINCT FROM bought.order_key AND context.item_offset = bought.item_offset
GROUP BY ALL
