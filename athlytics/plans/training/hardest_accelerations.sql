WITH peaks AS (
    SELECT event_date, athlete_id, first(event_time ORDER BY acceleration_kph_s DESC, event_time) AS peak_time,
        max(acceleration_kph_s) AS peak_kph_s
    FROM reading_metrics
    WHERE speed BETWEEN 0 AND 15 AND prev_speed BETWEEN 0 AND 15 AND elapsed_ms >= 1
    GROUP BY ALL
)
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY peak_kph_s DESC, athlete_id)::INTEGER AS place,
    athlete_id, peak_time, peak_kph_s, peak_kph_s / 3.6 AS peak_m_s2
FROM peaks
QUALIFY place <= 10
