SELECT CASE grouping(country, event_date) WHEN 0 THEN 'day' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
    country, event_date, count(*) AS row_count, count(DISTINCT athlete_id) AS athletes,
    avg(heart_rate) AS mean_heart_rate, avg(speed) AS mean_speed
FROM parsed_silver
GROUP BY ROLLUP (country, event_date)
