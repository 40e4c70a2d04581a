SELECT airliner_id, open_flights, pending_flights, c.flight_id AS controller_flight_id,
    CASE WHEN a.destination_id IS NOT NULL THEN a.flight_id END AS approach_flight_id,
    t.flight_id AS takeoff_flight_id, l.flight_id AS landing_flight_id,
    coalesce(c.flight_id = approach_flight_id AND c.flight_id = t.flight_id AND c.flight_id = l.flight_id, false)
        AS agree
FROM (
    SELECT airliner_id, count(*) AS open_flights, count(*) FILTER (actual_departure_time IS NULL) AS pending_flights
    FROM open_flight GROUP BY airliner_id
)
JOIN controller_flight c USING (airliner_id) JOIN approach_flight a USING (airliner_id)
LEFT JOIN takeoff_flight t USING (airliner_id) LEFT JOIN landing_flight l USING (airliner_id)
