-- Each topic message with the reading that it holds, if it is a UTF-8 JSON object.
WITH texts AS (SELECT *, try(decode(msg_value)) AS line FROM topic_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc FROM texts
)
SELECT partition_id, msg_offset, doc IS NOT NULL AS is_object,
    doc ->> '$.event_uuid' AS event_uuid,
    doc ->> '$.athlete_id' AS athlete_id,
    doc ->> '$.timestamp' AS timestamp,
    try_cast(CAST(doc -> '$.heart_rate' AS VARCHAR) AS DOUBLE) AS heart_rate,
    try_cast(CAST(doc -> '$.speed' AS VARCHAR) AS DOUBLE) AS speed,
    doc ->> '$.location' AS location
FROM objects
