-- The typed events of the reporting window, with their date as `day`.
SELECT *, try_strptime(event_date, '%Y%m%d')::DATE AS day
FROM $typed_events
WHERE regexp_full_match(event_date, '[0-9]{8}') AND day BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
