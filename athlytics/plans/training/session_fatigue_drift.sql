WITH steps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY athlete_id ORDER BY event_time) AS pause
    FROM timed_readings
    WHERE is_plausible
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS) OVER (PARTITION BY athlete_id ORDER BY event_time)
        AS workout
    FROM steps
),
halves AS (
    SELECT *, min(event_time) OVER whole AS start_time, max(event_time) OVER whole AS end_time,
        2 * epoch_us(event_time) < epoch_us(start_time) + epoch_us(end_time) AS is_early
    FROM numbered
    WINDOW whole AS (PARTITION BY athlete_id, workout)
)
SELECT athlete_id, start_time, end_time,
    sum(speed) FILTER (is_early) / sum(heart_rate) FILTER (is_early) AS first_efficiency,
    sum(speed) FILTER (NOT is_early) / sum(heart_rate) FILTER (NOT is_early) AS second_efficiency,
    second_efficiency / nullif(first_efficiency, 0) AS efficiency_ratio
FROM halves
WHERE end_time - start_time >= INTERVAL 60 SECONDS
GROUP BY athlete_id, start_time, end_time
