WITH target AS (
    SELECT airport_id, airport_id IN (
        SELECT airport_id FROM flight_employee JOIN flight USING (flight_id) JOIN airliner USING (airliner_id)
    ) AS refused
    FROM airport WHERE airport_id IN (SELECT airport_id FROM request WHERE kind = 'delete_airport')
),
gone_airport AS (SELECT airport_id FROM target WHERE NOT refused),
gone_airstrip AS (SELECT airstrip_id FROM airstrip JOIN gone_airport USING (airport_id)),
gone_airliner AS (SELECT airliner_id FROM airliner JOIN gone_airport USING (airport_id)),
gone_flight AS (SELECT flight_id FROM flight JOIN gone_airliner USING (airliner_id))
SELECT 'airport' AS table_name, airport_id::TEXT AS row_key, if(refused, 'refused', 'deleted') AS action FROM target
UNION SELECT 'airstrip', airstrip_id::TEXT, 'deleted' FROM gone_airstrip
UNION SELECT 'airliner', airliner_id::TEXT, 'deleted' FROM gone_airliner
UNION SELECT 'flight', flight_id::TEXT, 'deleted' FROM gone_flight
UNION SELECT 'employee', employee_id::TEXT, 'nulled' FROM employee JOIN gone_airport USING (airport_id)
UNION SELECT 'airliner_position', report_id::TEXT, 'deleted'
    FROM airliner_position JOIN gone_airliner USING (airliner_id)
UNION SELECT 'flight_ticket', ticket_number::TEXT, 'deleted' FROM flight_ticket JOIN gone_flight USING (flight_id)
UNION SELECT 'flight_airstrip', flight_id || '/' || airstrip_id, 'deleted' FROM flight_airstrip
    WHERE flight_id IN (SELECT * FROM gone_flight) OR airstrip_id IN (SELECT * FROM gone_airstrip)
