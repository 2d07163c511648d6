SELECT
    trim(regexp_replace(item_name, '[ \t\n\r\f]+', ' ', 'g'), ' ') AS item_name,
    first(category ORDER BY event_date DESC, category DESC) AS item_category,
    sum(purchase_sessions)::BIGINT AS purchase_sessions,
    sum(units_purchased)::BIGINT AS units_purchased,
    sum(item_revenue_usd) AS item_revenue_usd
FROM (
    SELECT *, trim(regexp_replace(item_category, '[ \t\n\r\f]+', ' ', 'g'), ' ') AS category
    FROM $mart_product_performance
    WHERE regexp_matches(item_name, '[^ \t\n\r\f]')
)
GROUP BY 1
HAVING sum(item_revenue_usd) > 0
ORDER BY 5 DESC, 1
LIMIT 25
