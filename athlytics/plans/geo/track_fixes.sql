-- The located readings with an athlete and a time, each as a point on the unit sphere. Two points that are a
-- straight distance d apart lie 2 * 6371000 * asin(d / 2) metres apart on the earth.
SELECT event_uuid, athlete_id, event_time, event_date, location,
    [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
     sin(radians(latitude))] AS spot
FROM located_readings
WHERE athlete_id IS NOT NULL AND event_time IS NOT NULL
