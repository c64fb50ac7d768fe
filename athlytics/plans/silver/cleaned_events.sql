-- The least accepted bronze copy of each event, capped after it was chosen.
SELECT event_uuid, athlete_id, timestamp, CASE WHEN is_over_limit THEN 220 ELSE heart_rate END AS heart_rate,
    speed, location, event_time
FROM parsed_bronze AS sent
WHERE NOT is_missing
QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY timestamp, athlete_id, sent.heart_rate, speed, location) = 1
