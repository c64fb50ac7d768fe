WITH live AS (
    SELECT athlete_id,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
             THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM topic_records ANTI JOIN warehouse_telemetry USING (event_uuid)
    WHERE event_uuid IS NOT NULL AND heart_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY timestamp, athlete_id) = 1
),
layers AS (
    SELECT athlete_id, event_time, false AS is_live FROM parsed_silver
    UNION ALL
    SELECT athlete_id, event_time, true FROM live
)
SELECT athlete_id, count(*) FILTER (NOT is_live) AS batch_events, count(*) FILTER (is_live) AS live_events,
    max(event_time) AS latest_event_time
FROM layers
GROUP BY athlete_id
