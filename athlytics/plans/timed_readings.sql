-- The silver rows that have an athlete and a time.
SELECT * FROM parsed_silver WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL
