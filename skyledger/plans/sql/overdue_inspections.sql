SELECT airliner_id, start_time AS status_fixation_time,
    (SELECT flight_id FROM flight f WHERE f.airliner_id = e.airliner_id AND f.actual_arrival_time <= e.start_time
     ORDER BY actual_arrival_time DESC, flight_id DESC LIMIT 1) AS flight_id
FROM episode e
WHERE next_start IS NULL AND status = 'waiting_to_be_checked_by_a_mechanic'
  AND start_time + INTERVAL 12 HOUR < (SELECT now FROM anchor)
