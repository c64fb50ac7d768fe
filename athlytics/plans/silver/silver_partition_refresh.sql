SELECT event_uuid, athlete_id, timestamp, heart_rate, speed, location, name, country, event_time::DATE AS event_date
FROM cleaned_events LEFT JOIN one_entry_per_athlete USING (athlete_id)
