-- The live figures per minute, with the exact number of sensors that the stream only estimates.
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS row_count,
    count(*) FILTER (is_missing OR is_over_limit) AS bad_rows, max(event_time) AS latest_event_time,
    count(DISTINCT athlete_id) AS active_sensors
FROM parsed_bronze
WHERE event_time IS NOT NULL
GROUP BY window_start
