SELECT
    stage_order,
    ['Product View', 'Add to Cart', 'Begin Checkout', 'Purchase'][stage_order] AS stage,
    reached[stage_order] AS sessions,
    reached[stage_order - 1] - sessions AS step_dropoff_sessions,
    sessions / nullif(reached[stage_order - 1], 0) AS step_conversion_rate,
    step_dropoff_sessions / nullif(reached[stage_order - 1], 0) AS step_dropoff_rate
FROM (
    SELECT
        [count(view_ts), count(cart_ts), count(checkout_ts), count(purchase_ts)] AS reached,
        unnest(range(1, 5)) AS stage_order
    FROM $funnel_paths
)
