-- What the replay decides for each dead letter. The ids that it hands out are not part of this.
SELECT event_uuid, athlete_id, timestamp, heart_rate, speed, location, count(*) AS copies,
    CASE WHEN event_uuid IN (SELECT event_uuid FROM cleaned_events) THEN 'superseded'
         WHEN heart_rate IS NOT NULL AND athlete_id IS NOT NULL AND timestamp IS NOT NULL THEN 'recovered'
         ELSE 'kept' END AS outcome
FROM parsed_bronze
WHERE is_missing
GROUP BY event_uuid, athlete_id, timestamp, heart_rate, speed, location
