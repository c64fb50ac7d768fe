WITH marked AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY athlete_id ORDER BY landed_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest_before
    FROM parsed_bronze
    WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT athlete_id, count(*) AS row_count, count(*) FILTER (event_time < newest_before) AS behind,
    max(date_sub('millisecond', event_time, newest_before)) FILTER (event_time < newest_before) AS max_behind_ms
FROM marked
GROUP BY athlete_id
