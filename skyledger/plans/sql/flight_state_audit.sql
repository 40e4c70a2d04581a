WITH newest AS (SELECT * FROM flight QUALIFY flight_id = max(flight_id) OVER (PARTITION BY airliner_id))
SELECT airliner_id, time, airstrip_id, flight_id, current_status AS airstrip_status, status AS airliner_status,
    actual_departure_time, actual_arrival_time
FROM airliner JOIN newest USING (airliner_id) JOIN kept USING (airliner_id)
JOIN flight_airstrip USING (flight_id) JOIN airstrip USING (airstrip_id)
