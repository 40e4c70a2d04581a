SELECT flight_id, airliner_id,
    strftime(scheduled_departure_time, '%Y-%m-%d %H:%M:%S.%f') AS scheduled_departure_time,
    strftime(scheduled_arrival_time, '%Y-%m-%d %H:%M:%S.%f') AS scheduled_arrival_time,
    strftime(actual_departure_time, '%Y-%m-%d %H:%M:%S.%f') AS actual_departure_time,
    strftime(actual_arrival_time, '%Y-%m-%d %H:%M:%S.%f') AS actual_arrival_time,
    coalesce((SELECT list(airstrip_id ORDER BY airstrip_id) FROM flight_airstrip l WHERE l.flight_id = f.flight_id), [])
        AS airstrip_ids,
    coalesce((SELECT list(employee_id ORDER BY employee_id) FROM flight_employee l WHERE l.flight_id = f.flight_id), [])
        AS employee_ids,
    (SELECT count(*) FROM flight_ticket t WHERE t.flight_id = f.flight_id) AS tickets_num,
    coalesce((SELECT list(passport_number ORDER BY ticket_number)
              FROM flight_ticket t JOIN passenger USING (passenger_id) WHERE t.flight_id = f.flight_id), [])
        AS passport_numbers
FROM flight f
