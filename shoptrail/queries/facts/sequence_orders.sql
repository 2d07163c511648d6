SELECT
    o.*,
    count(earlier.order_key) + 1 AS order_number_observed,
    arg_max(earlier.order_date, (earlier.order_ts, earlier.order_key)) AS previous_order_date,
    any_value(o.order_date) - previous_order_date AS days_since_previous_order
FROM $govern_orders AS o
LEFT JOIN $govern_orders AS earlier
    ON earlier.user_pseudo_id = o.user_pseudo_id AND (earlier.order_ts, earlier.order_key) < (o.order_ts, o.order_key)
GROUP BY ALL
