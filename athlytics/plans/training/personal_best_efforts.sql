WITH steps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid) AS pause
    FROM timed_readings
    WHERE speed BETWEEN 0 AND 15
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 SECONDS) OVER (PARTITION BY athlete_id ORDER BY event_time) AS run
    FROM steps
),
recent AS (
    SELECT athlete_id, unnest([10, 30, 60]) AS effort_length,
        list(speed) OVER (PARTITION BY athlete_id, run ORDER BY event_time, event_uuid ROWS 59 PRECEDING) AS speeds
    FROM numbered
)
SELECT athlete_id, effort_length, count(*) AS stretches, max(list_avg(speeds[-effort_length:])) AS best_mean_speed
FROM recent
WHERE len(speeds) >= effort_length
GROUP BY ALL
