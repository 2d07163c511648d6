-- Every session KPI at each grain that a report uses.
SELECT
    CASE
        WHEN grouping(session_date) = 0 THEN 'day'
        WHEN grouping(week_start, device_category) = 0 THEN 'segment week'
        WHEN grouping(week_start) = 0 THEN 'week'
        WHEN grouping(acquisition_channel) = 0 THEN 'channel'
        WHEN grouping(device_category) = 0 THEN 'device'
        WHEN grouping(user_type) = 0 THEN 'user type'
        ELSE 'all'
    END AS grain,
    week_start, session_date, acquisition_channel, acquisition_source, acquisition_medium, acquisition_campaign,
    device_category, country, user_type,
    count(session_key) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    sum(is_engaged_session)::BIGINT AS engaged_sessions,
    sum(has_product_view)::BIGINT AS product_view_sessions,
    sum(has_add_to_cart)::BIGINT AS add_to_cart_sessions,
    sum(has_begin_checkout)::BIGINT AS checkout_sessions,
    sum(has_purchase)::BIGINT AS purchase_sessions,
    sum(has_add_to_cart > has_purchase)::BIGINT AS abandoned_cart_sessions,
    sum(has_add_to_cart & has_purchase)::BIGINT AS cart_and_purchase_sessions,
    sum(has_begin_checkout & has_purchase)::BIGINT AS checkout_and_purchase_sessions,
    sum(transaction_count)::BIGINT AS transactions,
    fsum(session_revenue_usd) AS revenue_usd,
    sum(event_count)::BIGINT AS events,
    sum(page_view_count)::BIGINT AS page_views,
    fsum(engagement_time_seconds) AS engagement_time_seconds,
    avg(is_engaged_session) AS engagement_rate,
    avg(has_product_view) AS product_view_rate,
    add_to_cart_sessions / nullif(product_view_sessions, 0) AS add_to_cart_rate,
    avg(1 - has_purchase) FILTER (has_add_to_cart = 1) AS cart_abandonment_rate,
    avg(has_purchase) FILTER (has_begin_checkout = 1) AS checkout_completion_rate,
    purchase_sessions / nullif(sessions, 0) AS session_conversion_rate,
    revenue_usd / nullif(transactions, 0) AS average_order_value_usd,
    favg(session_revenue_usd) AS revenue_per_session_usd,
    favg(engagement_time_seconds) AS avg_engagement_seconds_per_session
FROM (SELECT *, date_trunc('week', session_date)::DATE AS week_start FROM $fct_sessions)
GROUP BY GROUPING SETS (
    (session_date, acquisition_channel, acquisition_source, acquisition_medium, acquisition_campaign,
     device_category, country, user_type),
    (week_start, acquisition_channel, device_category), (week_start),
    (acquisition_channel), (device_category), (user_type), ()
)
