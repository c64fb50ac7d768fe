SELECT event_uuid, date_trunc('second', event_time) AS second_start, athlete_id, name, speed_kph,
    dense_rank() OVER (PARTITION BY second_start ORDER BY speed_kph DESC)::INTEGER AS current_rank
FROM parsed_silver
WHERE event_time IS NOT NULL AND speed IS NOT NULL
QUALIFY current_rank <= 3
