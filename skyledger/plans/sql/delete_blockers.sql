SELECT 'employee' AS target_table, employee_id AS target_id, flight_id, employee_id
FROM flight_employee JOIN employee USING (employee_id)
WHERE employee_id IN (SELECT employee_id FROM request WHERE kind = 'delete_employee')
UNION
SELECT 'flight', flight_id, flight_id, employee_id FROM flight_employee JOIN flight USING (flight_id)
WHERE flight_id IN (SELECT flight_id FROM request WHERE kind = 'delete_flight')
UNION
SELECT 'airliner', airliner_id, flight_id, employee_id
FROM flight_employee JOIN flight USING (flight_id) JOIN airliner USING (airliner_id)
WHERE airliner_id IN (SELECT airliner_id FROM request WHERE kind = 'delete_airliner')
UNION
SELECT 'airport', airport_id, flight_id, employee_id
FROM flight_employee JOIN flight USING (flight_id) JOIN airliner USING (airliner_id) JOIN airport USING (airport_id)
WHERE airport_id IN (SELECT airport_id FROM request WHERE kind = 'delete_airport')
