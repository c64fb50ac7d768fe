WITH letters AS (
    SELECT event_uuid, athlete_id, timestamp, heart_rate, speed, location, NULL::VARCHAR AS name,
        NULL::VARCHAR AS country, CASE WHEN status = 'malformed_json' THEN raw_text END AS raw_text
    FROM bronze_line_validation
)
SELECT 'missing' AS store, * FROM letters WHERE event_uuid IS NULL OR heart_rate IS NULL
UNION ALL
SELECT 'all', * FROM letters WHERE event_uuid IS NULL OR heart_rate IS NULL OR heart_rate > 220
UNION ALL
SELECT 'silver', event_uuid, athlete_id, timestamp, heart_rate, speed, location, name, country, NULL
FROM bronze_to_silver
