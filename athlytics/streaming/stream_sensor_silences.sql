WITH signs AS (SELECT DISTINCT athlete_id, landed_at AS last_seen FROM bronze_telemetry WHERE athlete_id IS NOT NULL)
SELECT *, lead(last_seen) OVER (PARTITION BY athlete_id ORDER BY last_seen) AS resumed_at
FROM signs
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM bronze_telemetry)) - last_seen > INTERVAL 300 SECONDS
