SELECT event_uuid, athlete_id, event_time, is_new,
    avg(heart_rate) OVER (history ROWS 9 PRECEDING) AS smooth_heart_rate,
    lag(speed) OVER history AS prev_speed,
    date_sub('millisecond', lag(event_time) OVER history, event_time) AS elapsed_ms
FROM old_and_new_readings
WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL
WINDOW history AS (PARTITION BY athlete_id ORDER BY event_time, event_uuid)
QUALIFY bool_or(is_new) OVER (history ROWS 9 PRECEDING)
