WITH counted AS (
    SELECT airstrip_id, current_status,
        (SELECT count(*) FROM kept JOIN takeoff_flight USING (airliner_id)
         WHERE takeoff_airstrip_id = airstrip_id AND status = 'ready_for_takeoff' AND velocity > 400
           AND altitude::INT - origin_altitude >= 100) AS takeoffs,
        (SELECT count(*) FROM kept JOIN landing_flight USING (airliner_id)
         WHERE landing_airstrip_id = airstrip_id AND status = 'ready_to_land' AND velocity < 10) AS landings
    FROM airstrip
)
SELECT airstrip_id, current_status AS status_before,
    if(current_status = 'not_free' AND takeoffs + landings > 0, 'free', current_status) AS status_after,
    takeoffs, landings
FROM counted
