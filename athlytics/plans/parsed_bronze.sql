-- Bronze rows with their event time and the verdicts of the two main quality rules.
SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
         THEN try_cast(timestamp AS TIMESTAMP) END AS event_time,
    event_uuid IS NULL OR heart_rate IS NULL AS is_missing,
    coalesce(heart_rate > 220 OR isnan(heart_rate), false) AS is_over_limit
FROM bronze_telemetry
