SELECT event_date, movement_status, count(*) AS readings, count(DISTINCT athlete_id) AS athletes,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM reading_metrics
GROUP BY event_date, movement_status
