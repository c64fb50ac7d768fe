WITH steps AS (
    SELECT *, CASE WHEN event_time - prev_time <= INTERVAL 300 SECONDS
        THEN lag(zone_no) OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid) END AS prev_zone
    FROM reading_metrics
),
numbered AS (
    SELECT *, count(*) FILTER (zone_no IS DISTINCT FROM prev_zone)
        OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid) AS episode_no
    FROM steps
)
SELECT athlete_id, episode_no, zone_no, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS readings, first(prev_zone ORDER BY event_time, event_uuid) AS from_zone_no
FROM numbered
GROUP BY ALL
