WITH kept AS (
    SELECT * FROM bronze_line_validation
    WHERE event_uuid IS NOT NULL AND heart_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY timestamp, athlete_id, heart_rate, speed, location) = 1
)
SELECT athlete_id, event_uuid, timestamp, least(heart_rate, 220) AS heart_rate, speed, location, name, country
FROM kept LEFT JOIN roster_entries USING (athlete_id)
