SELECT
    table_name, row_count, column_count::BIGINT AS column_count,
    NOT EXISTS (FROM $check_results WHERE status = 'FAIL') AS gate_passed
FROM (
    SELECT 'stg_events' AS table_name, count(*) AS row_count, 28 AS column_count FROM $stg_events
    UNION ALL SELECT 'stg_item_events', count(*), 21 FROM $stg_item_events
    UNION ALL SELECT 'fct_sessions', count(*), 32 FROM $fct_sessions
    UNION ALL SELECT 'fct_orders', count(*), 23 FROM $fct_orders
    UNION ALL SELECT 'mart_daily_performance', count(*), 32 FROM $mart_daily_performance
    UNION ALL SELECT 'mart_weekly_executive', count(*), 17 FROM $mart_weekly_executive
    UNION ALL SELECT 'mart_product_performance', count(*), 21 FROM $mart_product_performance
    UNION ALL SELECT 'mart_customer_summary', count(*), 12 FROM $mart_customer_summary
    UNION ALL SELECT 'mart_purchase_cohorts', count(*), 9 FROM $mart_purchase_cohorts
    UNION ALL SELECT 'mart_executive_scorecard', count(*), 22 FROM $mart_executive_scorecard
    UNION ALL SELECT 'mart_conversion_comparisons', count(*), 17 FROM $conversion_estimates
    UNION ALL SELECT 'dq_results', count(*), 6 FROM $check_results
)
