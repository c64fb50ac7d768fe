SELECT event_uuid,
    CASE WHEN latitude IS NOT NULL THEN 'ok'
         WHEN coalesce(sent.location, '') = '' THEN 'missing'
         WHEN regexp_full_match(sent.location, '-?\d+(\.\d+)?,-?\d+(\.\d+)?') THEN 'out_of_range'
         ELSE 'malformed' END AS status,
    latitude, longitude, round(exact_lat, 6) || ',' || round(exact_lon, 6) AS location_text
FROM warehouse_telemetry AS sent LEFT JOIN located_readings USING (event_uuid)
