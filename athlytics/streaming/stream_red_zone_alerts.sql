WITH windows AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM timed_readings
    WHERE heart_rate IS NOT NULL
)
SELECT athlete_id, window_start, count(*) AS readings, avg(heart_rate) AS mean_heart_rate
FROM windows
GROUP BY ALL
HAVING count(*) >= 10 AND avg(heart_rate) >= 170
