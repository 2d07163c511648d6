SELECT
    day AS event_date,
    count(*) FILTER (event_name = 'view_item') AS view_item_events,
    count(*) FILTER (event_name = 'add_to_cart') AS add_to_cart_events,
    count(*) FILTER (event_name = 'begin_checkout') AS begin_checkout_events,
    count(*) FILTER (event_name = 'purchase') AS purchase_events
FROM $window_events
GROUP BY day
