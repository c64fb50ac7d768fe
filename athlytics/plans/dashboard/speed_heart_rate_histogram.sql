SELECT CASE WHEN speed IS NOT NULL THEN least(greatest(floor(speed), -1), 16)::INTEGER END AS speed_bin,
    CASE WHEN heart_rate IS NOT NULL THEN least(greatest(floor(heart_rate / 10) * 10, -10), 220)::INTEGER
         END AS heart_rate_bin,
    count(*) AS row_count, count(DISTINCT athlete_id) AS athletes
FROM parsed_silver
GROUP BY ALL
