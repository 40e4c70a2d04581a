WITH movement AS (
    SELECT flight_id, airliner_id, 'takeoff' AS usage_type, origin_id AS recorded_airport_id,
        actual_departure_time AS moment
    FROM routed
    UNION ALL
    SELECT flight_id, airliner_id, 'landing', destination_id, actual_arrival_time FROM routed
), fix AS (
    SELECT m.*, k.time AS fix_time, k.latitude, k.longitude
    FROM movement m LEFT JOIN kept k ON k.airliner_id = m.airliner_id
        AND k.time BETWEEN moment - INTERVAL 30 SECONDS AND moment + INTERVAL 30 SECONDS
    WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id, usage_type ORDER BY abs(epoch(k.time - moment)), k.time) = 1
), observed AS (
    SELECT flight_id, usage_type, a.airport_id AS observed_airport_id,
        distance_km(f.latitude, f.longitude, a.latitude, a.longitude) AS km
    FROM fix f, airspace a WHERE km <= 20
    QUALIFY row_number() OVER (PARTITION BY flight_id, usage_type ORDER BY km, a.airport_id) = 1
)
SELECT flight_id, usage_type, recorded_airport_id, fix_time, observed_airport_id, CASE
    WHEN fix_time IS NULL THEN 'no_fix'
    WHEN observed_airport_id IS NULL THEN 'off_airport'
    WHEN recorded_airport_id IS NULL THEN 'unrecorded'
    WHEN recorded_airport_id = observed_airport_id THEN 'confirmed' ELSE 'mismatch' END AS outcome
FROM fix LEFT JOIN observed USING (flight_id, usage_type)
