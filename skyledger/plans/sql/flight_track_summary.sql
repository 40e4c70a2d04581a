WITH track AS (
    SELECT flight_id, k.*, lag(latitude) OVER w AS last_latitude, lag(longitude) OVER w AS last_longitude
    FROM flight f LEFT JOIN kept k
        ON k.airliner_id = f.airliner_id AND time BETWEEN actual_departure_time AND actual_arrival_time
    WHERE actual_arrival_time > actual_departure_time
    WINDOW w AS (PARTITION BY flight_id ORDER BY time)
)
SELECT flight_id, count(time) AS positions,
    coalesce(sum(distance_km(last_latitude, last_longitude, latitude, longitude)), 0) AS flown_km,
    max(altitude) AS max_altitude, max(velocity) AS max_velocity
FROM track GROUP BY flight_id
