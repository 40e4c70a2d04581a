SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT airliner_id) AS airliners,
    from_status || '>' || status IN (
        'ready_for_takeoff>in_flight', 'in_flight>ready_to_land', 'ready_to_land>waiting_to_be_checked_by_a_mechanic',
        'waiting_to_be_checked_by_a_mechanic>to_be_checked_by_a_mechanic',
        'to_be_checked_by_a_mechanic>ready_for_takeoff',
        'to_be_checked_by_a_mechanic>faulty', 'faulty>to_be_checked_by_a_mechanic') AS expected
FROM (SELECT *, lag(status) OVER (PARTITION BY airliner_id ORDER BY time) AS from_status FROM kept)
WHERE from_status <> status GROUP BY from_status, status
