WITH member AS (
    SELECT passenger_id, min(passenger_id) OVER same AS survivor_id,
        (SELECT count(*) FROM flight_ticket t WHERE t.passenger_id = p.passenger_id) AS tickets_before
    FROM passenger p WHERE trim(passport_number, ' ') != ''
    WINDOW same AS (
        PARTITION BY translate(trim(passport_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
    QUALIFY count(*) OVER same > 1
)
SELECT *,
    if(passenger_id = survivor_id, sum(tickets_before) OVER (PARTITION BY survivor_id), 0)::BIGINT AS tickets_after
FROM member
