WITH steps AS (
    SELECT *, greatest(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0) AS gap
    FROM topic_messages
)
SELECT partition_id, count(*) AS deliveries, count(*) - count(DISTINCT msg_offset) AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM steps
GROUP BY partition_id
