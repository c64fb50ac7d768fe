SELECT event_uuid, athlete_id, event_time, smooth_heart_rate, acceleration_kph_s, training_zone, movement_status
FROM reading_metrics
