WITH candidate AS (
    SELECT request_id, s.airstrip_id, scheduled_arrival_time - INTERVAL 30 MINUTE AS window_start,
        scheduled_arrival_time + INTERVAL 30 MINUTE AS window_end
    FROM request JOIN flight USING (flight_id) JOIN airstrip s USING (airport_id) WHERE kind = 'assign_landing'
), counted AS (
    SELECT *, (
        SELECT count(*) FROM flight_airstrip l JOIN flight USING (flight_id)
        WHERE l.airstrip_id = c.airstrip_id AND (scheduled_arrival_time BETWEEN window_start AND window_end
            OR scheduled_departure_time BETWEEN window_start AND window_end)) AS flight_num
    FROM candidate c
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY flight_num, airstrip_id) = 1 AS least_loaded FROM counted
