SELECT airport_id, time_bucket(INTERVAL 10 MINUTE, time) AS window_start, count(DISTINCT airliner_id) AS airliners,
    count(DISTINCT airliner_id) FILTER (status = 'ready_to_land') AS landing_airliners
FROM valid p, airspace a
WHERE status IN ('in_flight', 'ready_to_land') AND received_at <= time + INTERVAL 1 HOUR
  AND distance_km(p.latitude, p.longitude, a.latitude, a.longitude) <= airspace_radius
GROUP BY airport_id, window_start
