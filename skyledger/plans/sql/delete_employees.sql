SELECT 'employee' AS table_name, employee_id::TEXT AS row_key,
    if(employee_id IN (SELECT employee_id FROM flight_employee), 'refused', 'deleted') AS action
FROM employee WHERE employee_id IN (SELECT employee_id FROM request WHERE kind = 'delete_employee')
