SELECT flight_id,
    CASE WHEN actual_arrival_time IS NOT NULL THEN 'arrived'
         WHEN actual_departure_time IS NOT NULL THEN 'airborne' ELSE 'pending' END AS phase,
    takeoff_airstrip_id, origin_id, origin_name, landing_airstrip_id, destination_id, destination_name,
    distance_km(origin_latitude, origin_longitude, destination_latitude, destination_longitude) AS route_km
FROM routed
