SELECT event_uuid, athlete_id, timestamp,
    CASE WHEN isfinite(heart_rate) THEN heart_rate END AS heart_rate,
    CASE WHEN isfinite(speed) THEN speed END AS speed,
    location
FROM bronze_telemetry
