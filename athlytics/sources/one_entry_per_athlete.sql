-- The least roster entry of each athlete.
SELECT athlete_id, name, country
FROM athletes
WHERE athlete_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY name NULLS LAST, country NULLS LAST) = 1
