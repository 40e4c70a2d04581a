SELECT airliner_id, time, report_id, latitude, longitude, altitude, velocity, status FROM kept
