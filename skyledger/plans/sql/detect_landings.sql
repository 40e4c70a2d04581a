SELECT airliner_id, time, flight_id, landing_airstrip_id AS airstrip_id,
    coalesce(actual_departure_time < time, false) AS can_close, 'waiting_to_be_checked_by_a_mechanic' AS status
FROM kept k LEFT JOIN landing_flight USING (airliner_id)
WHERE k.status = 'ready_to_land' AND velocity < 10
