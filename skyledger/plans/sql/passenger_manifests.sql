SELECT flight_id,
    (row_number() OVER (PARTITION BY flight_id ORDER BY lastname, firstname, ticket_number))::INT AS line_no,
    scheduled_departure_time::DATE AS flight_date, ticket_number,
    lastname || ' ' || firstname || coalesce(' ' || patronymic, '') AS full_name, passport_number, citizenship
FROM flight_ticket JOIN flight USING (flight_id) JOIN passenger USING (passenger_id)
