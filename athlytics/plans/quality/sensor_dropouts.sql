WITH moments AS (
    SELECT athlete_id, event_time, count(heart_rate) AS heart_rates
    FROM parsed_bronze
    WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, sum(heart_rates) OVER history AS run, lead(event_time) OVER history AS next_time
    FROM moments
    WINDOW history AS (PARTITION BY athlete_id ORDER BY event_time)
)
SELECT athlete_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS instants,
    last(next_time ORDER BY event_time) AS resumed_at
FROM runs
WHERE heart_rates = 0
GROUP BY athlete_id, run
