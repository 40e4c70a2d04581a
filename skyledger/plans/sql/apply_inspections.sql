WITH report AS (
    SELECT request_id, airliner_id, event_time,
        CASE new_state WHEN 'started' THEN 'to_be_checked_by_a_mechanic' WHEN 'passed' THEN 'ready_for_takeoff'
            WHEN 'failed' THEN 'faulty' END AS new_status
    FROM request WHERE kind = 'inspection'
), located AS (
    SELECT r.*, k.time AS seen_at, k.latitude, k.longitude, k.altitude
    FROM report r LEFT JOIN kept k ON k.airliner_id = r.airliner_id AND k.time <= r.event_time
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY k.time DESC) = 1
), judged AS (
    SELECT *, CASE
        WHEN airliner_id IS NULL OR event_time IS NULL OR new_status IS NULL THEN 'invalid'
        WHEN seen_at IS NULL THEN 'no_position'
        WHEN seen_at = event_time
          OR count(new_status) OVER (PARTITION BY airliner_id, event_time ORDER BY request_id) > 1 THEN 'duplicate'
        ELSE 'appended' END AS outcome
    FROM located
)
SELECT request_id, airliner_id, event_time AS time, outcome, if(outcome = 'appended', new_status, NULL) AS status,
    if(outcome = 'appended', latitude, NULL) AS latitude, if(outcome = 'appended', longitude, NULL) AS longitude,
    if(outcome = 'appended', altitude, NULL) AS altitude
FROM judged
