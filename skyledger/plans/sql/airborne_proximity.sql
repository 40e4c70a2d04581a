WITH fix AS (
    SELECT *, date_trunc('minute', time) AS minute_start FROM kept
    WHERE status IN ('in_flight', 'ready_to_land') AND altitude IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY airliner_id, minute_start)
)
SELECT a.airliner_id, minute_start, count(*) AS close_airliners,
    min(distance_km(a.latitude, a.longitude, b.latitude, b.longitude)) AS nearest_km
FROM fix a JOIN fix b USING (minute_start)
WHERE a.airliner_id <> b.airliner_id AND abs(a.altitude::INT - b.altitude) <= 600
  AND distance_km(a.latitude, a.longitude, b.latitude, b.longitude) <= 20
GROUP BY a.airliner_id, minute_start
