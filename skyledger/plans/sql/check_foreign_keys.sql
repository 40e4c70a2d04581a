SELECT table_name, column_name, missing_value, count(*) AS row_count FROM (
    SELECT 'employee' AS table_name, 'title' AS column_name, title AS missing_value FROM employee
        WHERE title NOT IN ('pilot', 'flight_controller', 'mechanic')
    UNION ALL SELECT 'airstrip', 'airport_id', airport_id::TEXT FROM airstrip ANTI JOIN airport USING (airport_id)
    UNION ALL SELECT 'airliner', 'airport_id', airport_id::TEXT FROM airliner ANTI JOIN airport USING (airport_id)
    UNION ALL SELECT 'employee', 'airport_id', airport_id::TEXT FROM employee ANTI JOIN airport USING (airport_id)
    UNION ALL SELECT 'flight', 'airliner_id', airliner_id::TEXT FROM flight ANTI JOIN airliner USING (airliner_id)
    UNION ALL SELECT 'airliner_position', 'airliner_id', airliner_id::TEXT
        FROM airliner_position ANTI JOIN airliner USING (airliner_id)
    UNION ALL SELECT 'flight_ticket', 'flight_id', flight_id::TEXT FROM flight_ticket ANTI JOIN flight USING (flight_id)
    UNION ALL SELECT 'flight_ticket', 'passenger_id', passenger_id::TEXT
        FROM flight_ticket ANTI JOIN passenger USING (passenger_id)
    UNION ALL SELECT 'flight_airstrip', 'flight_id', flight_id::TEXT
        FROM flight_airstrip ANTI JOIN flight USING (flight_id)
    UNION ALL SELECT 'flight_airstrip', 'airstrip_id', airstrip_id::TEXT
        FROM flight_airstrip ANTI JOIN airstrip USING (airstrip_id)
    UNION ALL SELECT 'flight_employee', 'flight_id', flight_id::TEXT
        FROM flight_employee ANTI JOIN flight USING (flight_id)
    UNION ALL SELECT 'flight_employee', 'employee_id', employee_id::TEXT
        FROM flight_employee ANTI JOIN employee USING (employee_id)
)
WHERE missing_value IS NOT NULL GROUP BY table_name, column_name, missing_value
