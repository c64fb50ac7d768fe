SELECT 'missing' AS folder, event_uuid, athlete_id, timestamp, heart_rate, speed, location
FROM parsed_bronze WHERE is_missing
UNION ALL
SELECT 'all', event_uuid, athlete_id, timestamp, heart_rate, speed, location
FROM parsed_bronze WHERE is_missing OR is_over_limit
