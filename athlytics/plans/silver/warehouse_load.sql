SELECT event_date, count(*) AS row_count, count(DISTINCT athlete_id) AS athletes,
    count(*) FILTER (name IS NULL) AS unnamed_rows, min(event_time) AS first_time, max(event_time) AS last_time
FROM parsed_silver
GROUP BY event_date
