WITH numbered AS (
    SELECT *, count(*) FILTER (event_time - prev_time > INTERVAL 300 SECONDS)
        OVER (PARTITION BY athlete_id ORDER BY event_time) AS workout
    FROM reading_metrics
)
SELECT athlete_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings,
    avg(heart_rate) AS mean_heart_rate, max(heart_rate) AS max_heart_rate, avg(speed) AS mean_speed,
    CASE WHEN workout > 0 THEN date_sub('second', min(prev_time), min(event_time)) END AS rest_seconds
FROM numbered
GROUP BY athlete_id, workout
