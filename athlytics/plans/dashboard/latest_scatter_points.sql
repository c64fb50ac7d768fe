SELECT event_uuid, name, speed, heart_rate FROM silver_by_recency WHERE place <= 500
