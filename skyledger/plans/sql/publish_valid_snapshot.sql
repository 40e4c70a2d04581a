WITH airports AS (
    SELECT airport_id AS id, CASE WHEN altitude >= 2000 THEN 'range'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates' END AS fault
    FROM airport
), airstrips AS (
    SELECT airstrip_id AS id, CASE WHEN current_status NOT IN ('free', 'not_free') THEN 'enum'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates'
        WHEN airport_id NOT IN (SELECT id FROM airports WHERE fault IS NULL) THEN 'reference' END AS fault
    FROM airstrip
), airliners AS (
    SELECT airliner_id AS id,
        if(airport_id NOT IN (SELECT id FROM airports WHERE fault IS NULL), 'reference', NULL) AS fault
    FROM airliner
), employees AS (
    SELECT employee_id AS id, CASE WHEN age NOT BETWEEN 19 AND 79 OR length(title) NOT BETWEEN 2 AND 50 THEN 'range'
        WHEN title NOT IN ('pilot', 'flight_controller', 'mechanic') THEN 'reference'
        WHEN airport_id IS NOT NULL AND airport_id NOT IN (SELECT id FROM airports WHERE fault IS NULL)
            THEN 'reference' END AS fault
    FROM employee
), passengers AS (
    SELECT passenger_id AS id, CASE WHEN length(passport_number) > 20 THEN 'range'
        WHEN passenger_id > min(passenger_id) OVER (PARTITION BY passport_number) THEN 'unique' END AS fault
    FROM passenger
), flights AS (
    SELECT flight_id AS id, CASE
        WHEN actual_arrival_time IS NOT NULL AND coalesce(actual_departure_time >= actual_arrival_time, true)
            THEN 'times'
        WHEN airliner_id NOT IN (SELECT id FROM airliners WHERE fault IS NULL) THEN 'reference' END AS fault
    FROM flight
), reports AS (
    SELECT *, coalesce(broken, if(airliner_id NOT IN (SELECT id FROM airliners WHERE fault IS NULL), 'reference', NULL))
        AS fault
    FROM judged_position
)
SELECT table_name, coalesce(fault, 'published') AS outcome, count(*) AS row_count FROM (
    SELECT 'airport' AS table_name, fault FROM airports
    UNION ALL SELECT 'airstrip', fault FROM airstrips
    UNION ALL SELECT 'airliner', fault FROM airliners
    UNION ALL SELECT 'employee', fault FROM employees
    UNION ALL SELECT 'passenger', fault FROM passengers
    UNION ALL SELECT 'flight', fault FROM flights
    UNION ALL SELECT 'flight_airstrip', CASE WHEN usage_type NOT IN ('takeoff', 'landing') THEN 'enum'
        WHEN flight_id NOT IN (SELECT id FROM flights WHERE fault IS NULL)
          OR airstrip_id NOT IN (SELECT id FROM airstrips WHERE fault IS NULL) THEN 'reference' END FROM flight_airstrip
    UNION ALL SELECT 'flight_employee', CASE WHEN flight_id NOT IN (SELECT id FROM flights WHERE fault IS NULL)
          OR employee_id NOT IN (SELECT id FROM employees WHERE fault IS NULL) THEN 'reference' END FROM flight_employee
    UNION ALL SELECT 'flight_ticket', CASE WHEN flight_id NOT IN (SELECT id FROM flights WHERE fault IS NULL)
          OR (passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT id FROM passengers WHERE fault IS NULL))
        THEN 'reference' END FROM flight_ticket
    UNION ALL SELECT 'airliner_position',
        coalesce(fault, if(row_number() OVER (PARTITION BY airliner_id, time, fault) > 1, 'unique', NULL)) FROM reports
) GROUP BY table_name, fault
