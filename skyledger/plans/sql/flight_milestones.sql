WITH flown AS (SELECT * FROM routed WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL)
SELECT * FROM (
    SELECT flight_id, 'ready_for_takeoff' AS status, airliner_id, scheduled_departure_time - INTERVAL 1 HOUR AS time,
        origin_id AS airport_id, origin_latitude AS latitude, origin_longitude AS longitude,
        origin_altitude::INT AS altitude FROM flown
    UNION ALL
    SELECT flight_id, 'in_flight', airliner_id, actual_departure_time,
        origin_id, origin_latitude, origin_longitude, origin_altitude::INT + 100 FROM flown
    UNION ALL
    SELECT flight_id, 'ready_to_land', airliner_id, scheduled_arrival_time - INTERVAL 20 MINUTE,
        destination_id, destination_latitude, destination_longitude, NULL FROM flown
    UNION ALL
    SELECT flight_id, 'waiting_to_be_checked_by_a_mechanic', airliner_id, actual_arrival_time,
        destination_id, destination_latitude, destination_longitude, destination_altitude FROM flown
) WHERE time IS NOT NULL
