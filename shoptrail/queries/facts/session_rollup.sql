SELECT
    session_key, user_pseudo_id, session_date, session_start_ts, session_end_ts, session_number,
    len(names) AS event_count,
    ifnull(engaged_msec, 0) / 1000 AS engagement_time_seconds,
    list_contains(engaged, 1)::BIGINT AS is_engaged_session,
    list_contains(names, 'session_start')::BIGINT AS has_session_start,
    list_contains(names, 'view_item')::BIGINT AS has_product_view,
    list_contains(names, 'add_to_cart')::BIGINT AS has_add_to_cart,
    list_contains(names, 'view_cart')::BIGINT AS has_view_cart,
    list_contains(names, 'begin_checkout')::BIGINT AS has_begin_checkout,
    list_contains(names, 'add_shipping_info')::BIGINT AS has_add_shipping_info,
    list_contains(names, 'add_payment_info')::BIGINT AS has_add_payment_info,
    list_contains(names, 'purchase')::BIGINT AS has_purchase,
    len([n FOR n IN names IF n = 'page_view']) AS page_view_count,
    len([n FOR n IN names IF n = 'view_item']) AS product_view_event_count,
    len([n FOR n IN names IF n = 'add_to_cart']) AS add_to_cart_event_count
FROM (
    SELECT
        session_key, any_value(user_pseudo_id) AS user_pseudo_id,
        list(event_name) AS names, list(session_engaged) AS engaged, sum(engagement_time_msec) AS engaged_msec,
        min(event_date) AS session_date, min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts,
        max(ga_session_number) AS session_number
    FROM $stg_events
    GROUP BY session_key
    HAVING session_key IS NOT NULL
)
