WITH exposures AS (
    SELECT
        user_pseudo_id, event_ts,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'experiment_id']) AS experiment_id,
        list_max([p.value.string_value FOR p IN event_params IF p.key = 'variant_id']) AS variant_id
    FROM $window_events
    WHERE event_name = 'experiment_impression'
), assigned AS (
    SELECT DISTINCT ON (experiment_id, user_pseudo_id) *
    FROM exposures
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY event_ts, variant_id
), variants AS (
    SELECT
        experiment_id, variant_id,
        count(DISTINCT a.user_pseudo_id) AS users, count(DISTINCT o.user_pseudo_id) AS converted_users,
        ifnull(sum(order_revenue_usd), 0) AS revenue_usd, converted_users / users AS conversion_rate,
        conversion_rate * (1 - conversion_rate) / users AS variance
    FROM assigned AS a
    LEFT JOIN $govern_orders AS o
        ON o.user_pseudo_id = a.user_pseudo_id AND order_ts BETWEEN event_ts AND event_ts + INTERVAL 168 HOURS
    GROUP BY experiment_id, variant_id
)
SELECT
    v.* EXCLUDE (variance),
    v.conversion_rate - c.conversion_rate AS difference_from_control,
    difference_from_control - 1.96 * sqrt(v.variance + c.variance) AS lower_95,
    difference_from_control + 1.96 * sqrt(v.variance + c.variance) AS upper_95
FROM variants AS v
LEFT JOIN variants AS c ON c.experiment_id = v.experiment_id AND c.variant_id = 'control' AND v.variant_id != 'control'
