SELECT airliner_id, airport_id, time, latitude, longitude, altitude, velocity, status,
    (epoch_us((SELECT now FROM anchor)) - epoch_us(time)) / 1e6 AS silent_seconds
FROM airliner LEFT JOIN latest USING (airliner_id)
