WITH correction AS (
    SELECT * FROM request QUALIFY request_id = max(request_id) OVER (PARTITION BY kind, flight_id)
), merged AS (
    SELECT f.*, if(d.request_id IS NULL, actual_departure_time, d.event_time) AS departure,
        if(a.request_id IS NULL, actual_arrival_time, a.event_time) AS arrival,
        CASE WHEN d.request_id IS NULL AND a.request_id IS NULL THEN 'untouched'
            WHEN arrival IS NULL OR departure < arrival THEN 'updated' ELSE 'refused' END AS action
    FROM flight f
    LEFT JOIN correction d ON d.flight_id = f.flight_id AND d.kind = 'set_departure'
    LEFT JOIN correction a ON a.flight_id = f.flight_id AND a.kind = 'set_arrival'
)
SELECT flight_id, if(action = 'updated', departure, actual_departure_time) AS actual_departure_time,
    if(action = 'updated', arrival, actual_arrival_time) AS actual_arrival_time, action
FROM merged
