WITH place AS (
    SELECT 'airport' AS table_name, airport_id AS id, latitude, longitude FROM airport
    UNION ALL SELECT 'airstrip', airstrip_id, latitude, longitude FROM airstrip
    UNION ALL SELECT 'hangar', h.hangar_id, h.latitude, h.longitude FROM (SELECT unnest(hangars) AS h FROM airport)
    UNION ALL SELECT 'airliner_position', report_id, latitude, longitude FROM airliner_position
), absent AS (
    SELECT report_id, unnest([
        if(airliner_id IS NULL, 'airliner_id', NULL), if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL), if(time IS NULL, 'time', NULL),
        if(velocity IS NULL, 'velocity', NULL), if(status IS NULL, 'status', NULL)]) AS name
    FROM airliner_position
)
SELECT table_name, id::TEXT AS row_key, 'latitude' AS column_name, 'coordinates' AS rule
FROM place WHERE abs(latitude) > 90
UNION SELECT table_name, id::TEXT, 'longitude', 'coordinates' FROM place WHERE abs(longitude) > 180
UNION SELECT 'airliner_position', report_id::TEXT, name, 'required' FROM absent WHERE name IS NOT NULL
UNION SELECT 'airliner_position', report_id::TEXT, 'altitude', 'range' FROM airliner_position WHERE altitude >= 20000
UNION SELECT 'airliner_position', report_id::TEXT, 'status', 'enum' FROM airliner_position
    WHERE status NOT IN ('ready_for_takeoff', 'in_flight', 'ready_to_land',
        'waiting_to_be_checked_by_a_mechanic', 'to_be_checked_by_a_mechanic', 'faulty')
UNION SELECT 'airport', airport_id::TEXT, 'altitude', 'range' FROM airport WHERE altitude >= 2000
UNION SELECT 'airstrip', airstrip_id::TEXT, 'current_status', 'enum' FROM airstrip
    WHERE current_status NOT IN ('free', 'not_free')
UNION SELECT 'employee', employee_id::TEXT, 'age', 'range' FROM employee WHERE age NOT BETWEEN 19 AND 79
UNION SELECT 'employee', employee_id::TEXT, 'title', 'range' FROM employee WHERE length(title) NOT BETWEEN 2 AND 50
UNION SELECT 'passenger', passenger_id::TEXT, 'passport_number', 'range' FROM passenger
    WHERE length(passport_number) > 20
UNION SELECT 'flight_airstrip', flight_id || '/' || airstrip_id, 'usage_type', 'enum' FROM flight_airstrip
    WHERE usage_type NOT IN ('takeoff', 'landing')
