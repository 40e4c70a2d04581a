WITH measured AS (
    SELECT origin_id, destination_id, date_trunc('week', scheduled_departure_time)::DATE AS week_start,
        (SELECT count(*) FROM flight_ticket t WHERE t.flight_id = r.flight_id) AS seats,
        (SELECT count(passenger_id) FROM flight_ticket t WHERE t.flight_id = r.flight_id) AS taken,
        CASE WHEN actual_arrival_time > actual_departure_time
            THEN (epoch_us(actual_arrival_time) - epoch_us(scheduled_arrival_time)) / 6e7 END AS delay
    FROM routed r WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL
)
SELECT origin_id, destination_id, week_start, count(*) AS flights, sum(seats)::BIGINT AS tickets,
    sum(taken)::BIGINT AS sold, sum(taken) / nullif(sum(seats), 0) AS load_factor, count(delay) AS completed,
    count(*) FILTER (delay <= 15) AS on_time, avg(delay) AS mean_delay_minutes
FROM measured GROUP BY origin_id, destination_id, week_start
