SELECT airport_id, airstrip_id, count(*) AS flight_num
FROM flight_airstrip JOIN airstrip USING (airstrip_id) JOIN flight USING (flight_id)
WHERE scheduled_departure_time BETWEEN (SELECT now - INTERVAL 7 DAY FROM anchor) AND (SELECT now FROM anchor)
GROUP BY airport_id, airstrip_id
QUALIFY count(*) = min(count(*)) OVER ()
