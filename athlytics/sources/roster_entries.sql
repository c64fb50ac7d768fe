-- The objects in the uploaded roster documents.
WITH arrays AS (
    SELECT file_id, uploaded_at,
        CASE WHEN NOT json_valid(body) THEN NULL
             WHEN regexp_matches(body, '^\s*\{') THEN '[' || body || ']'
             ELSE body END AS doc
    FROM roster_files
),
elements AS (
    SELECT file_id, uploaded_at, unnest(items) AS entry, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM arrays)
)
SELECT file_id, uploaded_at, position,
    entry ->> '$.athlete_id' AS athlete_id, entry ->> '$.name' AS name, entry ->> '$.country' AS country
FROM elements
WHERE json_type(entry) = 'OBJECT'
