SELECT floor(exact_lat * 1000)::INTEGER AS cell_lat, floor(exact_lon * 1000)::INTEGER AS cell_lon,
    count(*) AS row_count, count(DISTINCT athlete_id) AS athletes,
    avg(speed) AS mean_speed, avg(heart_rate) AS mean_heart_rate
FROM located_readings
GROUP BY ALL
