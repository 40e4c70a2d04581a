SELECT airliner_id, flight_id, airstrip_id, current_status AS airstrip_status,
    coalesce(current_status = 'free', false) AS cleared
FROM latest LEFT JOIN takeoff_flight USING (airliner_id) LEFT JOIN airstrip ON airstrip_id = takeoff_airstrip_id
WHERE status = 'ready_for_takeoff'
