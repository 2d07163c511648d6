WITH days AS (
    SELECT event_date, unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name
    FROM (SELECT unnest(generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY))::DATE AS event_date)
), counted AS (
    SELECT event_date, event_name, count(event_ts) AS event_count
    FROM days LEFT JOIN $stg_events USING (event_date, event_name)
    GROUP BY ALL
)
SELECT
    counted.*,
    avg(recent.event_count) AS baseline_events,
    4 * counted.event_count * count(recent.event_count) < ifnull(sum(recent.event_count), 0) AS is_outage
FROM counted
LEFT JOIN counted AS recent
    ON recent.event_name = counted.event_name AND counted.event_date - recent.event_date BETWEEN 1 AND 7
GROUP BY counted.event_date, counted.event_name, counted.event_count
