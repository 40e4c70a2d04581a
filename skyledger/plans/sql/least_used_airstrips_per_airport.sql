WITH recent AS (
    SELECT airstrip_id, flight_id FROM flight_airstrip JOIN flight USING (flight_id)
    WHERE scheduled_departure_time BETWEEN (SELECT now - INTERVAL 7 DAY FROM anchor) AND (SELECT now FROM anchor)
)
SELECT airport_id, airstrip_id, count(flight_id) AS flight_num,
    (sum(count(flight_id)) OVER (PARTITION BY airport_id))::BIGINT AS airport_flight_num
FROM airstrip LEFT JOIN recent USING (airstrip_id)
GROUP BY airport_id, airstrip_id
QUALIFY count(flight_id) = min(count(flight_id)) OVER (PARTITION BY airport_id)
