WITH hours AS (
    SELECT date_trunc('hour', landed_at) AS landed_hour,
        count(*) FILTER (event_time IS NULL) AS untimed,
        count(*) FILTER (event_time > landed_at) AS clock_ahead,
        count(*) FILTER (event_time <= landed_at) AS measured,
        list_sort(list(date_sub('millisecond', event_time, landed_at)) FILTER (event_time <= landed_at)) AS delays
    FROM parsed_bronze
    GROUP BY landed_hour
)
SELECT * EXCLUDE (delays), delays[(50 * measured + 99) // 100] AS p50_ms,
    delays[(95 * measured + 99) // 100] AS p95_ms, delays[measured] AS max_ms
FROM hours
