-- The silver rows, and the bronze events that silver does not have yet.
SELECT event_uuid, athlete_id, event_time, heart_rate, speed, false AS is_new FROM parsed_silver
UNION ALL
SELECT event_uuid, athlete_id, event_time,
    CASE WHEN isfinite(heart_rate) THEN heart_rate END, CASE WHEN isfinite(speed) THEN speed END, true
FROM cleaned_events
WHERE event_uuid NOT IN (SELECT event_uuid FROM warehouse_telemetry)
