WITH records AS (
    SELECT * REPLACE (CASE WHEN isfinite(speed) THEN speed END AS speed)
    FROM topic_records
    WHERE event_uuid IS NOT NULL AND isfinite(heart_rate)
),
kept AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
             THEN try_cast(timestamp AS TIMESTAMP) END AS event_time,
        coalesce(try_cast(speed::VARCHAR AS DECIMAL(18, 2))::DOUBLE, speed) AS speed_kph
    FROM records
    QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY timestamp, athlete_id, heart_rate, speed) = 1
)
SELECT event_uuid, athlete_id, name, event_time, speed_kph,
    round(avg(least(heart_rate, 220)) OVER (
        PARTITION BY athlete_id ORDER BY event_time NULLS FIRST, event_uuid ROWS 9 PRECEDING)) + 0 AS hr_bpm,
    dense_rank() OVER (PARTITION BY date_trunc('second', event_time) ORDER BY speed_kph DESC)::INTEGER
        AS current_rank
FROM kept LEFT JOIN one_entry_per_athlete USING (athlete_id)
