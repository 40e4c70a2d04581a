WITH leg AS (
    SELECT *, lag(destination_id) OVER w AS came_to, lag(scheduled_arrival_time) OVER w AS due,
        lag(actual_arrival_time) OVER w AS arrived
    FROM (SELECT DISTINCT passenger_id, flight_id FROM flight_ticket WHERE passenger_id IS NOT NULL)
    JOIN routed USING (flight_id)
    WINDOW w AS (PARTITION BY passenger_id ORDER BY scheduled_departure_time, flight_id)
)
SELECT origin_id AS airport_id, scheduled_departure_time::DATE AS connection_date, count(*) AS connections,
    count(*) FILTER (actual_departure_time < arrived + INTERVAL 30 MINUTE) AS missed
FROM leg
WHERE came_to = origin_id AND scheduled_departure_time BETWEEN due + INTERVAL 30 MINUTE AND due + INTERVAL 6 HOUR
GROUP BY origin_id, connection_date
