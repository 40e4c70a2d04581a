SELECT employee_id, airport_id, lastname || ' ' || firstname AS controller_name, total_flights, pending_flights,
    airport_id IS NOT NULL AND row_number() OVER (PARTITION BY airport_id ORDER BY pending_flights, employee_id) = 1
        AS least_loaded
FROM controller
