WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc FROM bronze_lines
),
fields AS (
    SELECT landed_at, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
             WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(field.type) END AS json_type
    FROM objects, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS line_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    field_name IN ('event_uuid', 'athlete_id', 'timestamp', 'location') AND json_type IN ('string', 'null')
        OR field_name IN ('heart_rate', 'speed') AND json_type IN ('number', 'null') AS fits_schema
FROM fields
GROUP BY field_name, json_type
