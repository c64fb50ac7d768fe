WITH suggestions AS (
    SELECT parsed_bronze.*, minutes
    FROM parsed_bronze LEFT JOIN range(-720, 841, 15) AS zones(minutes)
        ON athlete_id IS NOT NULL
        AND epoch_us(landed_at) - epoch_us(event_time) + minutes * 60000000 BETWEEN 0 AND 10000000
), judged AS (
    SELECT event_uuid, athlete_id, landed_at, event_time,
        CASE WHEN event_time IS NULL THEN NULL
             WHEN count(DISTINCT landed_at) OVER (PARTITION BY athlete_id, minutes, landed_at::DATE) >= 10
             THEN coalesce(minutes, 0) ELSE 0 END::INTEGER AS offset_minutes
    FROM suggestions
)
SELECT *, event_time - to_minutes(offset_minutes) AS utc_time FROM judged
