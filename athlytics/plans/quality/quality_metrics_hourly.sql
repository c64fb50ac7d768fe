SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS row_count,
    count(*) FILTER (heart_rate IS NULL) AS null_hr, count(*) FILTER (event_uuid IS NULL) AS null_uuid,
    count(*) FILTER (is_over_limit) AS outliers, count(*) FILTER (speed < 0) AS negative_speed,
    count(event_uuid) - count(DISTINCT event_uuid) AS duplicates,
    null_hr / row_count AS null_rate, outliers / row_count AS outlier_rate, duplicates / row_count AS duplicate_rate
FROM parsed_bronze
GROUP BY landed_hour
