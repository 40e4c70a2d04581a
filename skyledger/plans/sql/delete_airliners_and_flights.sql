WITH target_airliner AS (
    SELECT airliner_id,
        airliner_id IN (SELECT airliner_id FROM flight_employee JOIN flight USING (flight_id)) AS refused
    FROM airliner WHERE airliner_id IN (SELECT airliner_id FROM request WHERE kind = 'delete_airliner')
), target_flight AS (
    SELECT flight_id, flight_id IN (SELECT flight_id FROM flight_employee) AS refused
    FROM flight WHERE flight_id IN (SELECT flight_id FROM request WHERE kind = 'delete_flight')
),
gone_airliner AS (SELECT airliner_id FROM target_airliner WHERE NOT refused),
gone_flight AS (
    SELECT flight_id FROM flight JOIN gone_airliner USING (airliner_id)
    UNION SELECT flight_id FROM target_flight WHERE NOT refused
)
SELECT 'airliner' AS table_name, airliner_id::TEXT AS row_key, if(refused, 'refused', 'deleted') AS action
FROM target_airliner
UNION SELECT 'flight', flight_id::TEXT, 'refused' FROM target_flight WHERE refused
UNION SELECT 'flight', flight_id::TEXT, 'deleted' FROM gone_flight
UNION SELECT 'airliner_position', report_id::TEXT, 'deleted'
    FROM airliner_position JOIN gone_airliner USING (airliner_id)
UNION SELECT 'flight_ticket', ticket_number::TEXT, 'deleted' FROM flight_ticket JOIN gone_flight USING (flight_id)
UNION SELECT 'flight_airstrip', flight_id || '/' || airstrip_id, 'deleted'
    FROM flight_airstrip JOIN gone_flight USING (flight_id)
