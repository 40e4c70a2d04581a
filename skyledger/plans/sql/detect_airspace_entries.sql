WITH step AS (
    SELECT *, lag(latitude) OVER w AS last_latitude, lag(longitude) OVER w AS last_longitude
    FROM kept WINDOW w AS (PARTITION BY airliner_id ORDER BY time)
)
SELECT airliner_id, time, airport_id, distance_km(p.latitude, p.longitude, a.latitude, a.longitude) AS distance_km
FROM step p, airspace a
WHERE distance_km <= airspace_radius
  AND coalesce(distance_km(last_latitude, last_longitude, a.latitude, a.longitude) > airspace_radius, true)
