WITH step AS (
    SELECT *, row_number() OVER w AS step_no, lead(time) OVER w AS next_time
    FROM fresh WINDOW w AS (PARTITION BY airliner_id ORDER BY time)
), inside AS (
    SELECT airliner_id, airport_id, time, next_time,
        step_no - row_number() OVER (PARTITION BY airliner_id, airport_id ORDER BY time) AS visit
    FROM step p, airspace a WHERE distance_km(p.latitude, p.longitude, a.latitude, a.longitude) <= airspace_radius
)
SELECT airliner_id, airport_id, min(time) AS entry_time, last(next_time ORDER BY time) AS exit_time,
    count(*) AS positions
FROM inside GROUP BY airliner_id, airport_id, visit
