WITH steps AS (
    SELECT athlete_id, event_date,
        2 * 6371000 * asin(least(list_distance(lag(spot) OVER track, spot) / 2, 1)) AS metres,
        date_sub('microsecond', lag(event_time) OVER track, event_time) / 1e6 AS duration,
        metres / duration * 3.6 > 50 AS is_jump
    FROM track_fixes
    WINDOW track AS (PARTITION BY athlete_id ORDER BY event_time, event_uuid)
)
SELECT athlete_id, event_date, count(*) FILTER (NOT is_jump) AS legs, count(*) FILTER (is_jump) AS jumps,
    coalesce(sum(metres) FILTER (NOT is_jump), 0) AS distance_m,
    coalesce(sum(duration) FILTER (NOT is_jump), 0) AS moving_seconds
FROM steps
WHERE duration > 0 AND duration <= 30
GROUP BY ALL
