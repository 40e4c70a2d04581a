SELECT airliner_id, latitude, longitude,
    distance_km(latitude, longitude, destination_latitude, destination_longitude) AS distance_km
FROM latest JOIN approach_flight USING (airliner_id)
WHERE status = 'in_flight' AND distance_km < 20
