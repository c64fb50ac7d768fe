SELECT athlete_id, training_zone, count(*) AS readings,
    count(*) / sum(count(*)) OVER (PARTITION BY athlete_id) AS share
FROM reading_metrics
GROUP BY athlete_id, training_zone
