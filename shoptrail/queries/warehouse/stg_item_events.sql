SELECT
    day AS event_date, event_ts, event_name, user_pseudo_id, session_key, transaction_id, item_offset,
    line.* REPLACE (ifnull(line.quantity, 1) AS quantity)
FROM (SELECT *, unnest(items) AS line, unnest(range(len(items))) AS item_offset FROM $window_events)
