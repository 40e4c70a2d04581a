SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT id) AS id_count, min(id) AS lowest_id
FROM (
    SELECT 'passenger' AS table_name, passport_number AS key_value, passenger_id AS id FROM passenger
    UNION ALL
    SELECT 'airliner_position', airliner_id || '/' || strftime(time, '%Y-%m-%d %H:%M:%S.%f'), report_id
    FROM airliner_position
)
WHERE key_value IS NOT NULL GROUP BY table_name, key_value HAVING count(*) > 1
