SELECT event_uuid, athlete_id, heart_rate,
    CASE WHEN isnan(speed) THEN NULL WHEN speed < 0 THEN 0 WHEN speed > 15 THEN 15 ELSE speed END AS speed_kph,
    coalesce(NOT isnan(speed) AND speed NOT BETWEEN 0 AND 15, false) AS speed_clamped,
    CASE WHEN heart_rate IS NULL OR isnan(heart_rate) OR heart_rate = 0 THEN 'missing'
         WHEN heart_rate > 250 THEN 'outlier' ELSE 'normal' END AS hr_status
FROM bronze_telemetry
