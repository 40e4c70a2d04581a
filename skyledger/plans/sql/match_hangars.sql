WITH hangar AS (
    SELECT *, width * length * height AS room FROM (SELECT airport_id, unnest(hangars, recursive := true) FROM airport)
    WHERE hangar_id IS NOT NULL AND NOT (isnan(width) OR isnan(length) OR isnan(height))
)
SELECT airliner_id, a.airport_id, first(hangar_id ORDER BY room, hangar_id) AS hangar_id, min(room) AS volume,
    count(hangar_id) AS fitting_hangars
FROM airliner a LEFT JOIN hangar h
    ON h.airport_id = a.airport_id AND h.length >= a.length AND h.width >= a.width AND h.height >= a.height
GROUP BY airliner_id, a.airport_id
