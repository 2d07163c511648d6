WITH versions AS (
    SELECT * FROM $keyed_purchases WHERE session_key IS NOT NULL
), context AS (
    SELECT DISTINCT ON (order_key)
        order_key,
        if(transaction_id IS NULL, 'purchase_session_fallback', 'customer_transaction_id') AS order_key_source,
        transaction_id, event_ts AS order_ts, event_date AS order_date, user_pseudo_id, session_key
    FROM versions
    ORDER BY event_ts, user_pseudo_id, session_key, event_date
), amounts AS (
    SELECT
        order_key, max(purchase_revenue_usd) AS order_revenue_usd, max(total_item_quantity) AS item_quantity,
        max(unique_items) AS unique_items
    FROM versions
    GROUP BY order_key
)
SELECT * FROM context JOIN amounts USING (order_key)
