WITH RECURSIVE standing AS (
    SELECT date_trunc('second', event_time) AS second_start, athlete_id,
        last(spot ORDER BY event_time, event_uuid) AS spot
    FROM track_fixes
    GROUP BY ALL
),
links AS (
    SELECT second_start, own.athlete_id, other.athlete_id AS neighbour
    FROM standing AS own JOIN standing AS other USING (second_start)
    WHERE 2 * 6371000 * asin(least(list_distance(own.spot, other.spot) / 2, 1)) <= 15
),
reached AS (
    SELECT second_start, athlete_id, athlete_id AS origin FROM standing
    UNION
    SELECT second_start, neighbour, origin FROM reached JOIN links USING (second_start, athlete_id)
),
members AS (SELECT second_start, athlete_id, min(origin) AS pack_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY second_start, pack_id) AS pack_size
FROM members
QUALIFY pack_size > 1
