SELECT airliner_id, time, flight_id, takeoff_airstrip_id AS airstrip_id,
    altitude::INT - origin_altitude AS height_m, 'in_flight' AS status
FROM kept k JOIN takeoff_flight USING (airliner_id)
WHERE k.status = 'ready_for_takeoff' AND velocity > 400 AND height_m >= 100
