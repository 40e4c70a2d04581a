SELECT title, CASE
    WHEN title IN ('pilot', 'flight_controller', 'mechanic') THEN 'standard'
    WHEN length(title) BETWEEN 2 AND 50 THEN 'added' ELSE 'rejected' END AS outcome,
    count(employee_id) AS employees
FROM employee FULL JOIN (SELECT unnest(['pilot', 'flight_controller', 'mechanic']) AS title) USING (title)
GROUP BY ALL
