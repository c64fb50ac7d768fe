SELECT place, event_uuid, timestamp, name, speed, heart_rate, location FROM silver_by_recency WHERE place <= 10
