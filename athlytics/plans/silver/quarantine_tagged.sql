SELECT event_uuid, athlete_id, timestamp, heart_rate, speed, location, landed_at,
    concat_ws(',',
        CASE WHEN event_uuid IS NULL THEN 'missing_uuid' END,
        CASE WHEN heart_rate IS NULL THEN 'missing_hr' END,
        CASE WHEN is_over_limit THEN 'hr_over_limit' END,
        CASE WHEN isnan(heart_rate) THEN 'hr_nan' END,
        CASE WHEN athlete_id IS NULL THEN 'missing_athlete' END,
        CASE WHEN event_time IS NULL THEN 'bad_timestamp' END,
        CASE WHEN speed < 0 THEN 'negative_speed' END) AS reasons,
    CASE WHEN is_missing THEN 'reject' ELSE 'flag' END AS severity
FROM parsed_bronze
WHERE reasons <> ''
