WITH classed AS (
    SELECT landed_at::DATE AS landed_date,
        CASE WHEN is_missing THEN 'rejected'
             WHEN event_uuid IN (SELECT event_uuid FROM warehouse_telemetry) THEN 'stored'
             WHEN row_number() OVER (PARTITION BY event_uuid, is_missing ORDER BY landed_at) = 1 THEN 'new'
             ELSE 'duplicate' END AS fate
    FROM parsed_bronze
)
SELECT landed_date, count(*) AS ingested, count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'stored') AS already_stored, count(*) FILTER (fate = 'new') AS new_events,
    count(*) FILTER (fate = 'duplicate') AS duplicates
FROM classed
GROUP BY landed_date
