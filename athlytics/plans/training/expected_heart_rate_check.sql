-- A reading that lies more than 400 steps back weighs less than the last bit of a double.
WITH targets AS (
    SELECT *, 60 + 10 * least(greatest(speed, 0), 15) AS settled,
        event_time - lag(event_time) OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid) AS pause
    FROM timed_readings
    WHERE heart_rate IS NOT NULL AND speed IS NOT NULL
),
workouts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS) OVER (PARTITION BY athlete_id ORDER BY event_time)
        AS workout
    FROM targets
)
SELECT event_uuid, athlete_id, event_time, heart_rate,
    list_reduce(
        list(settled) OVER (PARTITION BY athlete_id, workout ORDER BY event_time, event_uuid ROWS 400 PRECEDING),
        lambda expected, beats: expected + 0.1 * (beats - expected)) AS expected_heart_rate,
    round(abs(heart_rate - expected_heart_rate), 6) > 30 AS is_anomaly
FROM workouts
