WITH lacking AS (
    SELECT
        order_key,
        date_trunc('week', session_date)::DATE AS week_start,
        (
            SELECT max(ledger_amount_usd) FROM $reconcile_order_ledger AS booked
            WHERE booked.order_key = placed.order_key AND outcome != 'cancelled' AND ledger_amount_usd > 0
        ) AS repair_usd
    FROM $govern_orders AS placed
    JOIN $session_rollup USING (session_key)
    WHERE ifnull(order_revenue_usd, 0) = 0
), weeks AS (
    SELECT
        week_start, revenue_usd, revenue_week_over_week_change,
        count(order_key) AS orders_without_revenue,
        count(repair_usd) AS repaired_orders,
        ifnull(sum(repair_usd), 0) AS recovered_usd,
        revenue_usd + recovered_usd AS restated_revenue_usd
    FROM $mart_weekly_executive
    LEFT JOIN lacking USING (week_start)
    GROUP BY week_start, revenue_usd, revenue_week_over_week_change
)
SELECT
    *,
    restated_revenue_usd / nullif(lag(restated_revenue_usd) OVER (ORDER BY week_start), 0) - 1
        AS restated_week_over_week_change
FROM weeks
