WITH queued AS (
    SELECT takeoff_airstrip_id AS airstrip_id, airliner_id FROM latest JOIN takeoff_flight USING (airliner_id)
    WHERE status = 'ready_for_takeoff'
    UNION ALL
    SELECT landing_airstrip_id, airliner_id FROM latest JOIN landing_flight USING (airliner_id)
    WHERE status = 'ready_to_land'
), pick AS (
    SELECT airport_id, airstrip_id, count(airliner_id) AS queue FROM airstrip LEFT JOIN queued USING (airstrip_id)
    GROUP BY airport_id, airstrip_id
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY count(airliner_id), airstrip_id) = 1
), alone AS (
    SELECT request_id, r.flight_id, p.airstrip_id, queue, CASE
        WHEN r.flight_id IN (SELECT flight_id FROM flight_airstrip WHERE usage_type = 'takeoff') THEN 'already_assigned'
        WHEN f.flight_id IS NULL THEN 'flight_not_found' WHEN p.airstrip_id IS NULL THEN 'no_airstrip'
        WHEN l.flight_id IS NOT NULL THEN 'duplicate' ELSE 'assigned' END AS verdict
    FROM request r LEFT JOIN pick p USING (airport_id) LEFT JOIN flight f ON f.flight_id = r.flight_id
    LEFT JOIN flight_airstrip l ON l.flight_id = r.flight_id AND l.airstrip_id = p.airstrip_id
    WHERE kind = 'assign_takeoff'
), judged AS (
    SELECT *, if(request_id > min(request_id) FILTER (verdict = 'assigned') OVER (PARTITION BY flight_id),
        'already_assigned', verdict) AS outcome
    FROM alone
)
SELECT request_id, flight_id, if(outcome = 'assigned', airstrip_id, NULL) AS airstrip_id,
    if(outcome = 'assigned', queue, NULL) AS queue_length, outcome
FROM judged
