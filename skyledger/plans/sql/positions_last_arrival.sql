SELECT k.airliner_id, time, status, flight_id,
    (epoch_us(time) - epoch_us(actual_arrival_time)) / 1e6 AS seconds_since_arrival
FROM kept k LEFT JOIN flight f ON f.airliner_id = k.airliner_id AND actual_arrival_time <= time
WHERE status IN ('waiting_to_be_checked_by_a_mechanic', 'to_be_checked_by_a_mechanic', 'faulty')
QUALIFY row_number() OVER (PARTITION BY k.airliner_id, time ORDER BY actual_arrival_time DESC, flight_id DESC) = 1
