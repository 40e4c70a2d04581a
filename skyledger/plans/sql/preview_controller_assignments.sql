WITH pick AS (
    SELECT * FROM controller
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY pending_flights, employee_id) = 1
), judged AS (
    SELECT request_id, f.flight_id, p.employee_id, pending_flights, CASE
        WHEN f.flight_id IS NULL THEN 'no_active_flight' WHEN p.employee_id IS NULL THEN 'no_controller'
        WHEN l.flight_id IS NOT NULL THEN 'duplicate' ELSE 'assigned' END AS outcome
    FROM request r LEFT JOIN controller_flight f USING (airliner_id) LEFT JOIN pick p USING (airport_id)
    LEFT JOIN flight_employee l ON l.flight_id = f.flight_id AND l.employee_id = p.employee_id
    WHERE kind = 'assign_controller'
)
SELECT request_id, flight_id, if(outcome = 'assigned', employee_id, NULL) AS employee_id,
    if(outcome = 'assigned', pending_flights, NULL) AS pending_flights, outcome
FROM judged
