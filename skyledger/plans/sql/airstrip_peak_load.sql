WITH movement AS (
    SELECT airstrip_id, if(usage_type = 'takeoff', scheduled_departure_time, scheduled_arrival_time) AS time
    FROM flight_airstrip JOIN flight USING (flight_id) JOIN airstrip USING (airstrip_id)
    WHERE usage_type IN ('takeoff', 'landing')
), loaded AS (
    SELECT *, count(*) OVER (PARTITION BY airstrip_id ORDER BY time
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) AS nearby
    FROM movement
)
SELECT airstrip_id, time::DATE AS movement_date, count(*) AS movements, max(nearby) AS peak_load,
    first(time ORDER BY nearby DESC, time) AS peak_time
FROM loaded GROUP BY airstrip_id, movement_date
