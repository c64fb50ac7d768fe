SELECT event_time::DATE AS event_date, training_zone, count(*) AS row_count, count(DISTINCT athlete_id) AS athletes,
    count(*) FILTER (current_rank = 1) AS first_places
FROM gold_fatigue_view
GROUP BY ALL
