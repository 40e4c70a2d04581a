WITH paired AS (
    SELECT *, lead(time) OVER w AS next_time, lead(latitude) OVER w AS next_latitude,
        lead(longitude) OVER w AS next_longitude
    FROM kept WINDOW w AS (PARTITION BY airliner_id ORDER BY time)
)
SELECT airliner_id, time, next_time, (epoch_us(next_time) - epoch_us(time)) / 1e6 AS gap_seconds,
    distance_km(latitude, longitude, next_latitude, next_longitude) AS distance_km,
    gap_seconds > 90 AS is_gap, distance_km > 5 AND distance_km / (gap_seconds / 3600) > 1500 AS is_jump
FROM paired WHERE status IN ('in_flight', 'ready_to_land') AND (is_gap OR is_jump)
