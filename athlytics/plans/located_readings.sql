-- The silver rows with a valid position, as exact decimals and as doubles.
SELECT *,
    try_cast(split_part(location, ',', 1) AS DECIMAL(34, 30)) AS exact_lat,
    try_cast(split_part(location, ',', 2) AS DECIMAL(34, 30)) AS exact_lon,
    try_cast(split_part(location, ',', 1) AS DOUBLE) AS latitude,
    try_cast(split_part(location, ',', 2) AS DOUBLE) AS longitude
FROM parsed_silver
WHERE regexp_full_match(location, '-?\d+(\.\d+)?,-?\d+(\.\d+)?') AND abs(exact_lat) <= 90 AND abs(exact_lon) <= 180
