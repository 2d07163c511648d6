SELECT
    day AS event_date, event_ts, event_name, event_previous_timestamp, event_bundle_sequence_id,
    user_pseudo_id, ga_session_id, session_key, ga_session_number, session_engaged, engagement_time_msec,
    page_location, page_referrer, platform,
    device.category AS device_category, device.operating_system, device.web_info.browser, geo.country, geo.region,
    traffic_source.source AS acquisition_source,
    traffic_source.medium AS acquisition_medium,
    traffic_source.name AS acquisition_campaign,
    transaction_id,
    ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd,
    ecommerce.refund_value_in_usd AS refund_value_usd,
    ecommerce.total_item_quantity, ecommerce.unique_items,
    len(items) AS items_in_event
FROM $window_events
