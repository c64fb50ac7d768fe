WITH judged AS (
    SELECT partition_id, msg_offset,
        CASE WHEN NOT is_object THEN 'malformed_json' WHEN event_uuid IS NULL THEN 'missing_uuid'
             WHEN heart_rate IS NULL THEN 'missing_hr' WHEN heart_rate > 220 THEN 'hr_over_limit' END AS reason
    FROM topic_records
)
SELECT 'accepted' AS sink, * FROM judged WHERE reason IS NULL OR reason = 'hr_over_limit'
UNION ALL
SELECT 'quarantine', * FROM judged WHERE reason IS NOT NULL
