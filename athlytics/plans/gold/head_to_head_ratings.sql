WITH RECURSIVE entries AS (
    SELECT date_trunc('minute', event_time) AS minute_start, floor(exact_lat * 100) AS cell_lat,
        floor(exact_lon * 100) AS cell_lon, athlete_id, max(speed) AS speed
    FROM located_readings
    WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 15
    GROUP BY ALL
),
duels AS (
    SELECT own.athlete_id, other.athlete_id AS opponent, (sign(own.speed - other.speed) + 1) / 2 AS win
    FROM entries AS own JOIN entries AS other USING (minute_start, cell_lat, cell_lon)
    WHERE own.athlete_id <> other.athlete_id
),
ratings AS (
    SELECT 0 AS iteration, athlete_id, count(*) AS games, sum(win) AS wins, 1::DOUBLE AS rating
    FROM duels GROUP BY athlete_id
    UNION ALL
    SELECT own.iteration + 1, own.athlete_id, own.games, own.wins,
        (own.wins + 0.5) / (sum(1 / (own.rating + other.rating)) + 1 / (own.rating + 1))
    FROM ratings AS own
    JOIN duels ON duels.athlete_id = own.athlete_id
    JOIN ratings AS other ON other.athlete_id = duels.opponent
    WHERE own.iteration < 10
    GROUP BY own.iteration, own.athlete_id, own.games, own.wins, own.rating
)
SELECT athlete_id, games, wins, rating FROM ratings WHERE iteration = 10
