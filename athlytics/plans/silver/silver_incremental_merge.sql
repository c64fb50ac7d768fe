SELECT *, false AS inserted FROM warehouse_telemetry
UNION ALL
SELECT event_uuid, athlete_id, timestamp, heart_rate, speed, location, name, country, true
FROM cleaned_events LEFT JOIN one_entry_per_athlete USING (athlete_id)
WHERE event_uuid NOT IN (SELECT event_uuid FROM warehouse_telemetry)
