SELECT check_name, 'WARN' AS severity, failure_count, if(failure_count > 0, 'WARN', 'PASS') AS status
FROM (
    SELECT
        (SELECT count(*) FROM $stg_events WHERE session_key IS NULL) AS events_missing_session_id,
        (SELECT purchases_without_usable_transaction_id FROM $profile_purchases)
            AS purchase_events_missing_transaction_id,
        (SELECT count(*) - count(DISTINCT order_key) FROM $keyed_purchases WHERE session_key IS NOT NULL)
            AS duplicate_purchase_event_rows,
        (SELECT count(*) FROM $govern_orders WHERE nullif(order_revenue_usd, 0) IS NULL)
            AS governed_orders_zero_revenue,
        (
            SELECT count(*)
            FROM (
                SELECT [product_view_sessions, add_to_cart_sessions, checkout_sessions, purchase_sessions] AS stages
                FROM $kpis_by_grain
                WHERE grain = 'all'
            )
            WHERE stages != list_reverse_sort(stages)
        ) AS aggregate_funnel_ordering
) UNPIVOT (failure_count FOR check_name IN (COLUMNS(*)))
