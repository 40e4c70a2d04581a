SELECT airliner_id, time, row_number() OVER (PARTITION BY airliner_id ORDER BY time DESC) AS recency,
    latitude, longitude, altitude, velocity, status
FROM kept
