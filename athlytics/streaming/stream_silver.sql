SELECT event_uuid, athlete_id, timestamp, CASE WHEN is_over_limit THEN 220 ELSE heart_rate END AS heart_rate,
    speed, location, landed_at, name, country
FROM parsed_bronze AS sent LEFT JOIN one_entry_per_athlete USING (athlete_id)
WHERE NOT is_missing
QUALIFY row_number() OVER (
    PARTITION BY event_uuid ORDER BY landed_at, timestamp, athlete_id, sent.heart_rate, speed, location) = 1
