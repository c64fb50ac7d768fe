SELECT event_uuid, athlete_id, kept.name AS old_name, kept.country AS old_country, roster.name, roster.country
FROM warehouse_telemetry AS kept LEFT JOIN one_entry_per_athlete AS roster USING (athlete_id)
WHERE kept.name IS DISTINCT FROM roster.name OR kept.country IS DISTINCT FROM roster.country
