WITH figures AS (
    SELECT athlete_id, count(*) AS points, avg(speed) AS mean_speed, avg(heart_rate) AS mean_heart_rate,
        corr(heart_rate, speed) AS correlation, regr_slope(heart_rate, speed) AS slope,
        count(*) >= 3 AND count(DISTINCT speed) > 1 AND count(DISTINCT heart_rate) > 1 AS is_defined
    FROM parsed_silver
    WHERE athlete_id IS NOT NULL AND is_plausible
    GROUP BY athlete_id
)
SELECT athlete_id, points, mean_speed, mean_heart_rate,
    CASE WHEN is_defined THEN correlation END AS correlation, CASE WHEN is_defined THEN slope END AS slope
FROM figures
