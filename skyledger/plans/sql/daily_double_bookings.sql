WITH booking AS (
    SELECT *, scheduled_departure_time::DATE AS flight_date FROM (
        SELECT 'airliner' AS resource_type, airliner_id AS resource_id, * FROM flight
        UNION
        SELECT 'pilot', employee_id, f.*
        FROM flight f JOIN flight_employee USING (flight_id) JOIN employee USING (employee_id) WHERE title = 'pilot'
    )
)
SELECT resource_type, resource_id, flight_date, list(flight_id ORDER BY flight_id) AS flight_ids,
    sum((SELECT count(*) FROM booking b
         WHERE b.resource_type = a.resource_type AND b.resource_id = a.resource_id AND b.flight_date = a.flight_date
           AND b.flight_id < a.flight_id AND a.scheduled_departure_time < b.scheduled_arrival_time
           AND b.scheduled_departure_time < a.scheduled_arrival_time))::BIGINT AS overlapping_pairs
FROM booking a GROUP BY resource_type, resource_id, flight_date HAVING count(*) > 1
