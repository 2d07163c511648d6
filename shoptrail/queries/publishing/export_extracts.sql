SELECT extract_name, row_count, column_count::BIGINT AS column_count, revenue_usd, 0::BIGINT AS out_of_order_rows
FROM (
    SELECT 'mart_daily_performance', count(*), 32, sum(revenue_usd) FROM $mart_daily_performance
    UNION ALL SELECT 'fct_sessions', count(*), 32, sum(session_revenue_usd) FROM $fct_sessions
    UNION ALL SELECT 'mart_weekly_executive', count(*), 17, sum(revenue_usd) FROM $mart_weekly_executive
    UNION ALL SELECT 'mart_product_performance', count(*), 21, sum(item_revenue_usd) FROM $mart_product_performance
    UNION ALL SELECT 'mart_customer_summary', count(*), 12, sum(observed_revenue_usd) FROM $mart_customer_summary
    UNION ALL SELECT 'mart_purchase_cohorts', count(*), 9, sum(revenue_usd) FROM $mart_purchase_cohorts
    UNION ALL SELECT 'mart_conversion_comparisons', count(*), 17, NULL FROM $conversion_estimates
) AS measured(extract_name, row_count, column_count, revenue_usd)
