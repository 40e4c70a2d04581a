SELECT flight_id, airliner_id, scheduled_arrival_time,
    actual_arrival_time IS NULL AS is_open, actual_departure_time IS NULL AS is_pending,
    (SELECT count(*) FROM request r WHERE kind = 'assign_landing' AND r.flight_id = f.flight_id) AS requests
FROM flight f
WHERE flight_id NOT IN (SELECT flight_id FROM flight_airstrip WHERE usage_type = 'landing')
