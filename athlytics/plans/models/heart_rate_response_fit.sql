WITH steps AS (
    SELECT athlete_id, heart_rate AS y, lag(heart_rate) OVER history AS h, speed AS s
    FROM timed_readings
    WHERE is_plausible
    WINDOW history AS (PARTITION BY athlete_id ORDER BY event_time, event_uuid)
    QUALIFY date_sub('microsecond', lag(event_time) OVER history, event_time) BETWEEN 500000 AND 1500000
),
fits AS (
    SELECT athlete_id, count(*) AS examples,
        CASE WHEN min(h) < max(h) AND min(s) < max(s) AND corr(h, s) ** 2 <= 0.9999
             THEN 1 - corr(h, s) ** 2 END AS independence,
        (regr_slope(y, h) - regr_slope(y, s) * regr_slope(s, h)) / independence AS carry_over,
        (regr_slope(y, s) - regr_slope(y, h) * regr_slope(h, s)) / independence AS speed_gain,
        avg(y) - carry_over * avg(h) - speed_gain * avg(s) AS intercept
    FROM steps
    GROUP BY athlete_id
    HAVING count(*) >= 30
)
SELECT athlete_id, examples, intercept, carry_over, speed_gain,
    sqrt(avg((y - intercept - carry_over * h - speed_gain * s) ** 2)) AS rmse
FROM fits JOIN steps USING (athlete_id)
GROUP BY ALL
