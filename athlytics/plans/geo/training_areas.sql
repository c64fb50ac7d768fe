WITH RECURSIVE visits AS (
    SELECT [floor(exact_lat * 1000)::INTEGER, floor(exact_lon * 1000)::INTEGER] AS cell, athlete_id
    FROM located_readings
),
visited AS (SELECT DISTINCT cell FROM visits),
touching AS (
    SELECT cell, [cell[1] + north, cell[2] + east] AS neighbour
    FROM visited, unnest([-1, 0, 1]) AS n(north), unnest([-1, 0, 1]) AS e(east)
    WHERE neighbour IN (SELECT cell FROM visited)
),
reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell)
),
areas AS (SELECT cell, min(origin) AS area FROM reached GROUP BY cell)
SELECT area[1] AS area_lat, area[2] AS area_lon, count(DISTINCT cell) AS cells, count(*) AS row_count,
    count(DISTINCT athlete_id) AS athletes
FROM visits JOIN areas USING (cell)
GROUP BY area
