SELECT airliner_id, report_id, time, latitude, longitude, altitude, velocity, status FROM latest
