WITH files AS (
    SELECT file_name, max(landed_at) AS last_landed_at, last_landed_at < TIMESTAMP '2026-04-22' AS purged
    FROM bronze_lines
    GROUP BY file_name
)
SELECT file_name, last_landed_at, purged,
    count(line_no) AS line_count,
    CASE WHEN purged THEN count(DISTINCT event_uuid) FILTER (heart_rate IS NOT NULL) END AS silver_events,
    CASE WHEN purged THEN count(line_no) FILTER (event_uuid IS NULL OR heart_rate IS NULL OR heart_rate > 220)
         END AS dead_letters
FROM files
LEFT JOIN bronze_line_validation USING (file_name)
GROUP BY file_name, last_landed_at, purged
