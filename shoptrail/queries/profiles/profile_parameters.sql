SELECT entry.key AS parameter_name, count(*) AS parameter_occurrences,
    count(DISTINCT event_name) AS event_names_using_parameter
FROM (SELECT event_name, unnest(event_params) AS entry FROM $window_events)
GROUP BY ALL
