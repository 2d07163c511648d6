SELECT table_name, partition_date, count(*) AS row_count
FROM (
    SELECT 'stg_events' AS table_name, event_date AS partition_date FROM $stg_events
    UNION ALL SELECT 'stg_item_events', event_date FROM $stg_item_events
    UNION ALL SELECT 'fct_sessions', session_date FROM $fct_sessions
    UNION ALL SELECT 'fct_orders', order_date FROM $fct_orders
    UNION ALL SELECT 'mart_daily_performance', session_date FROM $mart_daily_performance
    UNION ALL SELECT 'mart_product_performance', event_date FROM $mart_product_performance
)
GROUP BY ALL
