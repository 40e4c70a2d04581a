WITH named AS (SELECT name, min(airport_id) AS airport_id FROM airport GROUP BY name), asked AS (
    SELECT o.airport_id, flights_per_day, event_time::DATE + unnest(range(number_of_days))::INT AS flight_date
    FROM request JOIN named o ON o.name = departure_airport_name JOIN named d ON d.name = arrival_airport_name
    WHERE kind = 'plan_route' AND event_time IS NOT NULL AND flights_per_day > 0 AND number_of_days > 0
), compared AS (
    SELECT airport_id, flight_date, sum(flights_per_day)::BIGINT AS slots,
        (SELECT count(*) FROM airliner a WHERE a.airport_id = asked.airport_id) AS airliners,
        (SELECT count(*) FROM employee e WHERE e.airport_id = asked.airport_id AND title = 'pilot') AS pilots
    FROM asked GROUP BY airport_id, flight_date
)
SELECT *, greatest(0, slots - least(airliners, pilots // 2)) AS shortfall FROM compared
