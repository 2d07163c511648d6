SELECT
    * EXCLUDE (losses, median_seconds_to_purchase),
    ['Add to Cart', 'Begin Checkout', 'Purchase'][list_position(losses, list_max(losses))] AS weakest_step,
    list_max(losses) AS weakest_dropoff_rate,
    median_seconds_to_purchase
FROM (
    SELECT
        acquisition_channel, device_category,
        count(view_ts) AS view_sessions, count(cart_ts) AS cart_sessions,
        count(checkout_ts) AS checkout_sessions, count(purchase_ts) AS purchase_sessions,
        [
            (view_sessions - cart_sessions) / view_sessions,
            (cart_sessions - checkout_sessions) / nullif(cart_sessions, 0),
            (checkout_sessions - purchase_sessions) / nullif(checkout_sessions, 0)
        ] AS losses,
        quantile_disc(epoch_us(purchase_ts) - epoch_us(view_ts), 0.5) / 1e6 AS median_seconds_to_purchase
    FROM $funnel_paths JOIN $fct_sessions USING (session_key)
    GROUP BY acquisition_channel, device_category
)
