WITH runs AS (SELECT DISTINCT date_trunc('hour', landed_at) + INTERVAL 1 HOUR AS run_at FROM bronze_telemetry)
SELECT run_at, count(*) AS ingested, count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (is_missing OR is_over_limit) AS quarantined,
    count(DISTINCT event_uuid) FILTER (NOT is_missing) AS silver_events
FROM runs JOIN parsed_bronze ON landed_at < run_at
GROUP BY run_at
