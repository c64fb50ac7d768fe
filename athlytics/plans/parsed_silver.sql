-- Silver rows with their event time, null for non-finite numbers, and the speed that leaderboards compare.
SELECT * REPLACE (
        CASE WHEN isfinite(heart_rate) THEN heart_rate END AS heart_rate,
        CASE WHEN isfinite(speed) THEN speed END AS speed),
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
         THEN try_cast(timestamp AS TIMESTAMP) END AS event_time,
    CAST(event_time AS DATE) AS event_date,
    CASE WHEN isfinite(speed)
         THEN coalesce(try_cast(speed::VARCHAR AS DECIMAL(18, 2))::DOUBLE, speed) END AS speed_kph,
    heart_rate > 0 AND heart_rate < 220 AND speed BETWEEN 0 AND 15 AS is_plausible
FROM warehouse_telemetry
