-- A reading that lies more than 400 steps back weighs less than the last bit of a double.
SELECT event_uuid, athlete_id, event_time,
    list_reduce(
        list(heart_rate) OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid ROWS 400 PRECEDING),
        lambda mean, beats: mean + 0.1 * (beats - mean)) AS ema_heart_rate
FROM timed_readings
WHERE heart_rate IS NOT NULL
