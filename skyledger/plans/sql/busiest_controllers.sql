SELECT (row_number() OVER (ORDER BY count(*) DESC, employee_id))::INT AS place,
    employee_id, lastname, firstname, patronymic, count(*) AS flight_num
FROM flight_employee JOIN employee USING (employee_id) JOIN flight USING (flight_id)
WHERE title = 'flight_controller'
  AND scheduled_departure_time BETWEEN (SELECT now - INTERVAL 1 MONTH FROM anchor) AND (SELECT now FROM anchor)
GROUP BY employee_id, lastname, firstname, patronymic
QUALIFY place <= 5
