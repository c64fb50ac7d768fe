-- The silver rows as stored, numbered from the newest.
SELECT row_number() OVER (ORDER BY event_time DESC, event_uuid)::INTEGER AS place, warehouse_telemetry.*
FROM warehouse_telemetry JOIN parsed_silver USING (event_uuid)
