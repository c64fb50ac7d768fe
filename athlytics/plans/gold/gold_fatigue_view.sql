WITH measured AS (
    SELECT *,
        avg(heart_rate) OVER (history ROWS 9 PRECEDING) AS smooth,
        speed - lag(speed) OVER history AS delta,
        date_sub('millisecond', lag(event_time) OVER history, event_time) / 1000 AS elapsed
    FROM parsed_silver
    WINDOW history AS (PARTITION BY athlete_id ORDER BY event_time NULLS FIRST, event_uuid)
)
SELECT event_uuid, athlete_id, name, country, event_time, location, speed_kph,
    round(smooth) + 0 AS hr_bpm,
    coalesce(try_cast((delta / elapsed)::VARCHAR AS DECIMAL(38, 24))::DECIMAL(18, 2)::DOUBLE, delta / elapsed)
        AS acceleration_kph_s,
    CASE WHEN smooth >= 170 THEN '4. VO2 Max (Red)' WHEN smooth >= 150 THEN '3. Threshold (Orange)'
         WHEN smooth >= 120 THEN '2. Aerobic (Green)' ELSE '1. Recovery (Blue)' END AS training_zone,
    CASE WHEN delta > 0.5 THEN '🚀 ACCELERATING' WHEN delta < -0.5 THEN '🛑 BRAKING' ELSE 'STEADY' END
        AS movement_status,
    dense_rank() OVER (PARTITION BY date_trunc('second', event_time) ORDER BY speed_kph DESC)::INTEGER
        AS current_rank
FROM measured
