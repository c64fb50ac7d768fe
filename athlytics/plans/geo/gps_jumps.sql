SELECT event_uuid, athlete_id, event_time, location,
    2 * 6371000 * asin(least(list_distance(lag(spot) OVER track, spot) / 2, 1)) AS from_previous_m,
    2 * 6371000 * asin(least(list_distance(lead(spot) OVER track, spot) / 2, 1)) AS to_next_m
FROM track_fixes
WINDOW track AS (PARTITION BY athlete_id ORDER BY event_time, event_uuid)
QUALIFY from_previous_m > 100 AND to_next_m > 100
    AND event_time - lag(event_time) OVER track <= INTERVAL 30 SECONDS
    AND lead(event_time) OVER track - event_time <= INTERVAL 30 SECONDS
    AND 2 * 6371000 * asin(least(list_distance(lag(spot) OVER track, lead(spot) OVER track) / 2, 1)) <= 100
