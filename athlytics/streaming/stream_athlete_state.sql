SELECT athlete_id, event_uuid, event_time, CASE WHEN is_over_limit THEN 220 ELSE heart_rate END AS heart_rate,
    speed, location, count(*) OVER (PARTITION BY athlete_id) AS packets
FROM parsed_bronze AS sent
WHERE NOT is_missing AND athlete_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY athlete_id ORDER BY event_time DESC, event_uuid, sent.heart_rate, speed, location) = 1
