WITH sensors AS (
    SELECT athlete_id, count(*) AS row_count, count(*) FILTER (heart_rate IS NULL OR is_over_limit) AS faults
    FROM parsed_bronze
    WHERE athlete_id IS NOT NULL
    GROUP BY athlete_id
)
SELECT *, faults / row_count AS fault_rate, sum(faults) OVER () / sum(row_count) OVER () AS fleet_rate
FROM sensors
QUALIFY row_count >= 30 AND faults * sum(row_count) OVER () > 2 * row_count * sum(faults) OVER ()
