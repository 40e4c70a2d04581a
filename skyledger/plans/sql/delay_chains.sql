WITH RECURSIVE late AS (
    SELECT * FROM flight
    WHERE actual_arrival_time > actual_departure_time
      AND actual_departure_time > scheduled_departure_time + INTERVAL 15 MINUTE
), usage AS (
    SELECT 'airliner ' || airliner_id AS resource, late.* FROM late
    UNION ALL
    SELECT 'pilot ' || employee_id, late.*
    FROM late JOIN flight_employee USING (flight_id) JOIN employee USING (employee_id) WHERE title = 'pilot'
), cause AS (
    SELECT a.flight_id, first(b.flight_id ORDER BY b.actual_arrival_time DESC, b.flight_id DESC) AS cause_flight_id
    FROM usage a LEFT JOIN usage b ON a.resource = b.resource
        AND b.actual_arrival_time BETWEEN a.actual_departure_time - INTERVAL 60 MINUTE AND a.actual_departure_time
    GROUP BY a.flight_id
), traced AS (
    SELECT flight_id, cause_flight_id, flight_id AS root_flight_id, 0 AS depth FROM cause WHERE cause_flight_id IS NULL
    UNION ALL
    SELECT c.flight_id, c.cause_flight_id, root_flight_id, depth + 1
    FROM cause c JOIN traced t ON c.cause_flight_id = t.flight_id
)
SELECT * FROM traced
