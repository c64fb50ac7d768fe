SELECT * FROM gold_fatigue_view ORDER BY event_time DESC, current_rank, event_uuid
