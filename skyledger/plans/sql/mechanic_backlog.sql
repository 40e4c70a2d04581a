WITH placed AS (
    SELECT a.airport_id, p.status FROM latest p, airspace a
    WHERE status IN ('waiting_to_be_checked_by_a_mechanic', 'to_be_checked_by_a_mechanic', 'faulty')
    QUALIFY row_number() OVER (
        PARTITION BY airliner_id ORDER BY distance_km(p.latitude, p.longitude, a.latitude, a.longitude), airport_id) = 1
), workforce AS (SELECT airport_id, count(*) AS hands FROM employee WHERE title = 'mechanic' GROUP BY airport_id)
SELECT airport_id, count(*) FILTER (status = 'waiting_to_be_checked_by_a_mechanic') AS waiting,
    count(*) FILTER (status = 'to_be_checked_by_a_mechanic') AS under_check,
    count(*) FILTER (status = 'faulty') AS faulty,
    coalesce(hands, 0) AS mechanics, count(*) / hands AS airliners_per_mechanic
FROM placed LEFT JOIN workforce USING (airport_id) GROUP BY airport_id, hands
