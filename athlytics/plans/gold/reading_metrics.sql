-- Each timed reading with what follows from the athlete's readings before it.
SELECT *,
    avg(heart_rate) OVER (history ROWS 9 PRECEDING) AS smooth_heart_rate,
    lag(speed) OVER history AS prev_speed,
    lag(event_time) OVER history AS prev_time,
    date_sub('millisecond', prev_time, event_time) AS elapsed_ms,
    (speed - prev_speed) / (elapsed_ms / 1000) AS acceleration_kph_s,
    CASE WHEN smooth_heart_rate >= 170 THEN 4 WHEN smooth_heart_rate >= 150 THEN 3
         WHEN smooth_heart_rate >= 120 THEN 2 ELSE 1 END AS zone_no,
    ['1. Recovery (Blue)', '2. Aerobic (Green)', '3. Threshold (Orange)', '4. VO2 Max (Red)'][zone_no]
        AS training_zone,
    CASE WHEN speed - prev_speed > 0.5 THEN '🚀 ACCELERATING' WHEN speed - prev_speed < -0.5 THEN '🛑 BRAKING'
         ELSE 'STEADY' END AS movement_status
FROM timed_readings
WINDOW history AS (PARTITION BY athlete_id ORDER BY event_time, event_uuid)
