WITH airports AS (
    SELECT *, CASE WHEN city IN ('', 'NULL') OR country IN ('', 'NULL') THEN 'required'
        WHEN altitude >= 2000 THEN 'range'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates' END AS reason
    FROM airport
), accepted AS (SELECT airport_id FROM airports WHERE reason IS NULL)
SELECT * REPLACE (nullif(nullif(label, ''), 'NULL') AS label) FROM (
    SELECT 'airport' AS table_name, airport_id AS record_id, name AS label, latitude::DOUBLE AS measure, reason
    FROM airports
    UNION ALL
    SELECT 'airstrip', airstrip_id, current_status, latitude::DOUBLE, CASE
        WHEN current_status IN ('', 'NULL') THEN 'required' WHEN current_status NOT IN ('free', 'not_free') THEN 'enum'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates'
        WHEN airport_id NOT IN (SELECT * FROM accepted) THEN 'reference' END
    FROM airstrip
    UNION ALL
    SELECT 'airliner', airliner_id, NULL, length, if(airport_id NOT IN (SELECT * FROM accepted), 'reference', NULL)
    FROM airliner
    UNION ALL
    SELECT 'employee', employee_id, lastname, age, CASE
        WHEN title IN ('', 'NULL') OR lastname IN ('', 'NULL') OR firstname IN ('', 'NULL') THEN 'required'
        WHEN age NOT BETWEEN 19 AND 79 OR length(title) NOT BETWEEN 2 AND 50 THEN 'range'
        WHEN title NOT IN ('pilot', 'flight_controller', 'mechanic')
          OR (airport_id IS NOT NULL AND airport_id NOT IN (SELECT * FROM accepted)) THEN 'reference' END
    FROM employee
)
