SELECT flight_id,
    coalesce(list(employee_id ORDER BY employee_id) FILTER (title = 'pilot'), []) AS pilot_ids,
    coalesce(list(employee_id ORDER BY employee_id) FILTER (title = 'flight_controller'), []) AS controller_ids,
    count(employee_id) - count(*) FILTER (title IN ('pilot', 'flight_controller')) AS other_links,
    count(*) FILTER (title = 'pilot') >= 2
        AND count(*) FILTER (title = 'flight_controller' AND airport_id = origin_id) > 0
        AND count(*) FILTER (title = 'flight_controller' AND airport_id = destination_id) > 0 AS fully_crewed
FROM routed LEFT JOIN (SELECT DISTINCT * FROM flight_employee) USING (flight_id)
LEFT JOIN employee USING (employee_id)
GROUP BY flight_id
