SELECT athlete_id, 'unknown' AS status, count(*) AS row_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM bronze_telemetry ANTI JOIN athletes USING (athlete_id)
WHERE athlete_id IS NOT NULL
GROUP BY athlete_id
UNION ALL
SELECT athlete_id, 'silent', 0, NULL, NULL FROM one_entry_per_athlete ANTI JOIN bronze_telemetry USING (athlete_id)
