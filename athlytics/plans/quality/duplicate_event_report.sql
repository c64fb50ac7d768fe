SELECT event_uuid, count(*) AS copies,
    count(DISTINCT struct_pack(athlete_id, timestamp, heart_rate, speed, location)) AS payloads,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM bronze_telemetry
WHERE event_uuid IS NOT NULL
GROUP BY event_uuid
HAVING count(*) > 1
