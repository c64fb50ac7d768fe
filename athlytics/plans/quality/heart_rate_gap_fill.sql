WITH moments AS (
    SELECT athlete_id, event_time, min(heart_rate) FILTER (heart_rate > 0 AND heart_rate <= 220) AS beats
    FROM parsed_bronze
    WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
framed AS (
    SELECT *,
        max(event_time) FILTER (beats IS NOT NULL) OVER behind AS before_time,
        min(event_time) FILTER (beats IS NOT NULL) OVER ahead AS after_time,
        arg_max(beats, event_time) OVER behind AS before_beats,
        arg_min(beats, event_time) OVER ahead AS after_beats
    FROM moments
    WINDOW behind AS (PARTITION BY athlete_id ORDER BY event_time RANGE INTERVAL 30 SECONDS PRECEDING),
        ahead AS (PARTITION BY athlete_id ORDER BY event_time DESC RANGE INTERVAL 30 SECONDS PRECEDING)
)
SELECT athlete_id, event_time, before_time, after_time,
    before_beats + (after_beats - before_beats) * date_sub('microsecond', before_time, event_time)
        / date_sub('microsecond', before_time, after_time) AS filled_heart_rate
FROM framed
WHERE beats IS NULL
