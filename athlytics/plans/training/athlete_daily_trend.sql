WITH days AS (
    SELECT athlete_id, event_date, count(*) AS readings, avg(heart_rate) AS mean_heart_rate, max(speed) AS max_speed
    FROM timed_readings
    GROUP BY ALL
)
SELECT days.*, count(*) AS week_readings, avg(heart_rate) AS week_mean_heart_rate,
    count(DISTINCT recent.event_date)::INTEGER AS week_active_days
FROM days JOIN timed_readings AS recent
    ON recent.athlete_id = days.athlete_id AND days.event_date - recent.event_date BETWEEN 0 AND 6
GROUP BY ALL
