WITH standings AS (
    SELECT *, date_trunc('second', event_time) AS second_start,
        coalesce(try_cast(speed::VARCHAR AS DECIMAL(18, 2))::DOUBLE, speed) AS speed_kph
    FROM old_and_new_readings
    WHERE event_time IS NOT NULL
)
SELECT event_uuid, athlete_id, second_start, speed_kph,
    CASE WHEN NOT is_new THEN dense_rank() OVER (PARTITION BY second_start, is_new ORDER BY speed_kph DESC)::INTEGER
         END AS old_rank,
    dense_rank() OVER (PARTITION BY second_start ORDER BY speed_kph DESC)::INTEGER AS current_rank
FROM standings
QUALIFY bool_or(is_new) OVER (PARTITION BY second_start)
