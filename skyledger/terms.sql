WITH
judged_position AS (
    SELECT *, CASE
        WHEN airliner_id IS NULL OR latitude IS NULL OR longitude IS NULL
          OR time IS NULL OR velocity IS NULL OR status IS NULL THEN 'required'
        WHEN status NOT IN ('ready_for_takeoff', 'in_flight', 'ready_to_land',
            'waiting_to_be_checked_by_a_mechanic', 'to_be_checked_by_a_mechanic', 'faulty') THEN 'enum'
        WHEN altitude >= 20000 THEN 'range'
        WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'coordinates' END AS broken
    FROM airliner_position
),
valid AS (SELECT * EXCLUDE (broken) FROM judged_position WHERE broken IS NULL),
kept AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY airliner_id, time ORDER BY report_id) = 1),
fresh AS (
    SELECT * FROM kept
    QUALIFY time = max(time) OVER (PARTITION BY airliner_id ORDER BY report_id)
),
latest AS (SELECT * FROM kept QUALIFY time = max(time) OVER (PARTITION BY airliner_id)),
anchor AS (SELECT max(time) AS now FROM valid),
episode AS (
    SELECT airliner_id, status, min(time) AS start_time, count(*) AS positions,
        lead(min(time)) OVER (PARTITION BY airliner_id ORDER BY min(time)) AS next_start
    FROM (
        SELECT *, row_number() OVER (PARTITION BY airliner_id ORDER BY time)
            - row_number() OVER (PARTITION BY airliner_id, status ORDER BY time) AS run
        FROM kept
    )
    GROUP BY airliner_id, status, run
),
flight_end AS (
    SELECT l.flight_id, l.usage_type, l.airstrip_id, a.*
    FROM flight_airstrip l JOIN airstrip s USING (airstrip_id) JOIN airport a ON a.airport_id = s.airport_id
    QUALIFY row_number() OVER (PARTITION BY l.flight_id, l.usage_type ORDER BY l.airstrip_id) = 1
),
routed AS (
    SELECT f.*,
        o.airstrip_id AS takeoff_airstrip_id, o.airport_id AS origin_id, o.name AS origin_name,
        o.country AS origin_country, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
        o.altitude AS origin_altitude,
        d.airstrip_id AS landing_airstrip_id, d.airport_id AS destination_id, d.name AS destination_name,
        d.country AS destination_country, d.latitude AS destination_latitude, d.longitude AS destination_longitude,
        d.altitude AS destination_altitude
    FROM flight f
    LEFT JOIN flight_end o ON o.flight_id = f.flight_id AND o.usage_type = 'takeoff'
    LEFT JOIN flight_end d ON d.flight_id = f.flight_id AND d.usage_type = 'landing'
),
open_flight AS (SELECT * FROM routed WHERE actual_arrival_time IS NULL),
controller_flight AS (
    SELECT * FROM open_flight
    QUALIFY row_number() OVER (PARTITION BY airliner_id ORDER BY scheduled_arrival_time DESC, flight_id DESC) = 1
),
approach_flight AS (
    SELECT * FROM open_flight
    QUALIFY row_number() OVER (PARTITION BY airliner_id ORDER BY scheduled_departure_time DESC, flight_id DESC) = 1
),
takeoff_flight AS (
    SELECT * FROM open_flight WHERE origin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airliner_id ORDER BY scheduled_departure_time DESC, flight_id DESC) = 1
),
landing_flight AS (
    SELECT * FROM open_flight WHERE destination_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airliner_id ORDER BY scheduled_arrival_time DESC, flight_id DESC) = 1
),
airspace AS (SELECT * FROM airport WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
controller AS (
    SELECT e.*,
        (SELECT count(*) FROM flight_employee l WHERE l.employee_id = e.employee_id) AS total_flights,
        (SELECT count(*) FROM flight_employee l JOIN flight f USING (flight_id)
         WHERE l.employee_id = e.employee_id AND f.actual_departure_time IS NULL) AS pending_flights
    FROM employee e WHERE title = 'flight_controller'
),
request AS (SELECT DISTINCT * FROM service_request),
bundle AS (SELECT DISTINCT ON (bundle_id) * FROM flight_bundle)
