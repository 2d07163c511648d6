-- The audit table without its time and wording.
SELECT check_name, 'ERROR' AS severity, failure_count::BIGINT AS failure_count,
    if(failure_count = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT
        abs(exported - staged) AS source_to_stage_event_count,
        session_rows - session_keys AS session_primary_key_unique,
        order_rows - order_keys AS order_primary_key_unique,
        session_rows - dated_inside AS session_dates_in_expected_range,
        negative_orders AS nonnegative_order_revenue,
        abs(order_rows - purchase_keys) AS orders_reconcile_to_governed_order_keys,
        abs(daily_sessions - session_rows) AS daily_mart_sessions_reconcile,
        abs(daily_orders - order_rows) AS daily_mart_transactions_reconcile_to_orders,
        (abs(ifnull(daily_revenue, 0) - ifnull(order_revenue, 0)) > 0.01)::BIGINT
            AS daily_mart_revenue_reconciles_to_orders,
        overfull_cells AS cohort_retention_not_above_one
    FROM (SELECT count(*) AS exported FROM $window_events)
    POSITIONAL JOIN (SELECT count(*) AS staged FROM $stg_events)
    POSITIONAL JOIN (
        SELECT count(DISTINCT order_key) AS purchase_keys FROM $keyed_purchases WHERE session_key IS NOT NULL
    )
    POSITIONAL JOIN (
        SELECT
            count(*) AS session_rows, count(DISTINCT session_key) AS session_keys,
            count(*) FILTER (session_date BETWEEN DATE '2020-11-01' AND DATE '2021-01-31') AS dated_inside
        FROM $fct_sessions
    )
    POSITIONAL JOIN (
        SELECT
            count(*) AS order_rows, count(DISTINCT order_key) AS order_keys, sum(order_revenue_usd) AS order_revenue,
            count(*) FILTER (order_revenue_usd < 0) AS negative_orders
        FROM $fct_orders
    )
    POSITIONAL JOIN (
        SELECT sum(sessions) AS daily_sessions, sum(transactions) AS daily_orders, sum(revenue_usd) AS daily_revenue
        FROM $mart_daily_performance
    )
    POSITIONAL JOIN (
        SELECT count(*) AS overfull_cells FROM $mart_purchase_cohorts WHERE observed_purchaser_retention_rate > 1
    )
) UNPIVOT INCLUDE NULLS (failure_count FOR check_name IN (COLUMNS(*)))
UNION ALL
FROM $dq_warning_checks
