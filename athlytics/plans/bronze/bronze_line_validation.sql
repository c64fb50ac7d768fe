WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM bronze_lines
    WHERE NOT regexp_full_match(line, '[ \t]*')
)
SELECT file_name, line_no,
    doc ->> '$.event_uuid' AS event_uuid,
    doc ->> '$.athlete_id' AS athlete_id,
    doc ->> '$.timestamp' AS timestamp,
    try_cast(CAST(doc -> '$.heart_rate' AS VARCHAR) AS DOUBLE) AS heart_rate,
    try_cast(CAST(doc -> '$.speed' AS VARCHAR) AS DOUBLE) AS speed,
    doc ->> '$.location' AS location,
    CASE WHEN doc IS NULL THEN 'malformed_json'
         WHEN heart_rate IS NULL AND json_type(doc, '$.heart_rate') <> 'NULL' THEN 'wrong_type'
         WHEN speed IS NULL AND json_type(doc, '$.speed') <> 'NULL' THEN 'wrong_type'
         ELSE 'ok' END AS status,
    CASE WHEN status <> 'ok' THEN line END AS raw_text
FROM objects
