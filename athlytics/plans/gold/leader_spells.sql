WITH leaders AS (
    SELECT DISTINCT athlete_id, date_trunc('second', event_time) AS second_start, speed_kph
    FROM timed_readings
    QUALIFY speed_kph = max(speed_kph) OVER (PARTITION BY second_start)
),
spells AS (
    SELECT *, second_start - to_seconds(row_number() OVER (PARTITION BY athlete_id ORDER BY second_start)) AS spell
    FROM leaders
)
SELECT athlete_id, min(second_start) AS start_second, max(second_start) AS end_second,
    count(*) AS seconds_led, max(speed_kph) AS top_speed_kph
FROM spells
GROUP BY athlete_id, spell
