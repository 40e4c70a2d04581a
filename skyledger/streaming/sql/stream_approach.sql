SELECT DISTINCT report_id, airliner_id, time, flight_id,
    distance_km(latitude, longitude, destination_latitude, destination_longitude) AS distance_km,
    status AS reported_status
FROM valid JOIN approach_flight USING (airliner_id)
WHERE distance_km <= 20 AND status <> 'ready_to_land'
