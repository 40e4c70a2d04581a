WITH keyed AS (
    SELECT 'airport' AS table_name, airport_id::TEXT AS row_key FROM airport
    UNION ALL SELECT 'hangar', unnest(hangars).hangar_id::TEXT FROM airport
    UNION ALL SELECT 'airstrip', airstrip_id::TEXT FROM airstrip
    UNION ALL SELECT 'airliner', airliner_id::TEXT FROM airliner
    UNION ALL SELECT 'employee', employee_id::TEXT FROM employee
    UNION ALL SELECT 'passenger', passenger_id::TEXT FROM passenger
    UNION ALL SELECT 'flight', flight_id::TEXT FROM flight
    UNION ALL SELECT 'flight_airstrip', flight_id || '/' || airstrip_id FROM flight_airstrip
    UNION ALL SELECT 'flight_employee', flight_id || '/' || employee_id FROM flight_employee
    UNION ALL SELECT 'flight_ticket', ticket_number::TEXT FROM flight_ticket
), counted AS (SELECT *, count(row_key) OVER (PARTITION BY table_name, row_key) AS holders FROM keyed)
SELECT table_name, count(*) AS row_count, count(*) - count(row_key) AS keyless_rows,
    count(DISTINCT row_key) FILTER (holders > 1) AS repeated_keys, min(row_key) FILTER (holders > 1) AS example_key
FROM counted GROUP BY table_name
