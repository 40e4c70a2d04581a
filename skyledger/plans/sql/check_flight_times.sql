SELECT flight_id, airliner_id, actual_departure_time, actual_arrival_time, CASE
    WHEN actual_departure_time IS NULL THEN 'no_departure'
    WHEN actual_departure_time = actual_arrival_time THEN 'same_time'
    WHEN actual_departure_time > actual_arrival_time THEN 'arrival_first' END AS problem
FROM flight WHERE actual_arrival_time IS NOT NULL AND problem IS NOT NULL
