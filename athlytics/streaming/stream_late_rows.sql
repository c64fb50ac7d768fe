WITH arrivals AS (
    SELECT landed_at::DATE AS landed_date, CASE WHEN event_time <= landed_at THEN event_time END AS usable_time
    FROM parsed_bronze
),
watermarks AS (
    SELECT landed_date,
        max(max(usable_time)) OVER (ORDER BY landed_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 10 MINUTES AS watermark
    FROM arrivals
    GROUP BY landed_date
)
SELECT landed_date, watermark, count(usable_time) - count(*) FILTER (usable_time < watermark) AS on_time,
    count(*) FILTER (usable_time < watermark) AS late, count(*) FILTER (usable_time IS NULL) AS unusable
FROM arrivals JOIN watermarks USING (landed_date)
GROUP BY ALL
