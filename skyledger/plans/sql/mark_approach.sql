SELECT airliner_id, time, flight_id, km AS distance_km, if(km <= 20, 'ready_to_land', reported) AS status,
    coalesce(km <= 20, false) AND reported <> 'ready_to_land' AS changed
FROM (
    SELECT airliner_id, time, flight_id, status AS reported,
        distance_km(latitude, longitude, destination_latitude, destination_longitude) AS km
    FROM kept LEFT JOIN approach_flight USING (airliner_id)
)
