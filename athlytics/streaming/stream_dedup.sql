SELECT DISTINCT * EXCLUDE (landed_at) FROM bronze_telemetry WHERE event_uuid IS NOT NULL
UNION ALL
SELECT * EXCLUDE (landed_at) FROM bronze_telemetry WHERE event_uuid IS NULL
