SELECT event_uuid, athlete_id, event_time, count(*) OVER frame AS frame_rows,
    avg(heart_rate) OVER frame AS smooth_heart_rate
FROM timed_readings
WINDOW frame AS (PARTITION BY athlete_id ORDER BY event_time RANGE INTERVAL 10 SECONDS PRECEDING)
