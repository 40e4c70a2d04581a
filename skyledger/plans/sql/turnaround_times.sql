WITH stay AS (
    SELECT flight_id, airliner_id, destination_id AS airport_id, actual_arrival_time AS begins,
        lead(actual_departure_time) OVER (PARTITION BY airliner_id ORDER BY actual_departure_time, flight_id) AS ends
    FROM routed WHERE actual_departure_time IS NOT NULL
    QUALIFY airport_id IS NOT NULL AND actual_departure_time < begins AND begins < ends
), spent AS (
    SELECT airport_id, status,
        greatest(epoch(least(ends, coalesce(next_start, (SELECT now FROM anchor))) - greatest(begins, start_time)), 0)
            / 60 AS minutes
    FROM stay JOIN episode USING (airliner_id)
)
SELECT airport_id, turnarounds, ground_minutes,
    coalesce(sum(minutes) FILTER (status = 'waiting_to_be_checked_by_a_mechanic'), 0) / turnarounds AS waiting_minutes,
    coalesce(sum(minutes) FILTER (status = 'to_be_checked_by_a_mechanic'), 0) / turnarounds AS check_minutes,
    coalesce(sum(minutes) FILTER (status = 'faulty'), 0) / turnarounds AS faulty_minutes,
    coalesce(sum(minutes) FILTER (status = 'ready_for_takeoff'), 0) / turnarounds AS ready_minutes,
    ground_minutes - waiting_minutes - check_minutes - faulty_minutes - ready_minutes AS other_minutes
FROM (SELECT airport_id, count(*) AS turnarounds, avg(epoch(ends - begins)) / 60 AS ground_minutes FROM stay GROUP BY 1)
LEFT JOIN spent USING (airport_id)
GROUP BY airport_id, turnarounds, ground_minutes
