SELECT event_uuid, athlete_id, timestamp, heart_rate, speed, location FROM topic_records WHERE is_object
