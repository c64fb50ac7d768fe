WITH ranks AS (
    SELECT *, dense_rank() OVER (PARTITION BY hour_start ORDER BY top_speed_kph DESC)::INTEGER AS hour_rank
    FROM (
        SELECT date_trunc('hour', event_time) AS hour_start, athlete_id, max(speed_kph) AS top_speed_kph
        FROM timed_readings GROUP BY ALL
    )
)
SELECT ranks.*, earlier.hour_rank AS previous_rank
FROM ranks LEFT JOIN ranks AS earlier
    ON earlier.athlete_id = ranks.athlete_id AND earlier.hour_start = ranks.hour_start - INTERVAL 1 HOUR
