SELECT (row_number() OVER (ORDER BY count(passenger_id) DESC, flight_id))::INT AS place,
    flight_id, count(passenger_id) AS sales_num, origin_name, origin_country, destination_name, destination_country
FROM routed JOIN flight_ticket USING (flight_id)
WHERE scheduled_departure_time BETWEEN (SELECT now - INTERVAL 1 MONTH FROM anchor) AND (SELECT now FROM anchor)
GROUP BY flight_id, origin_name, origin_country, destination_name, destination_country
QUALIFY place <= 10
