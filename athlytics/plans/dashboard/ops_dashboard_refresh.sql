SELECT count(*) AS total_rows, max(event_time) AS latest_event_time,
    date_sub('second', max(event_time), TIMESTAMP '2026-04-20') AS lag_seconds,
    count(DISTINCT athlete_id) AS active_sensors
FROM parsed_silver
