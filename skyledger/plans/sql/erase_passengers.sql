WITH marked AS (
    SELECT *, coalesce(passenger_id IN (
        SELECT passenger_id FROM request JOIN passenger USING (passenger_id) WHERE kind = 'delete_passenger'
    ), false) AS cleared
    FROM flight_ticket
)
SELECT flight_id, count(*) AS tickets, list(ticket_number ORDER BY ticket_number) FILTER (cleared) AS cleared_tickets,
    count(passenger_id) FILTER (NOT cleared) AS sold_after
FROM marked GROUP BY flight_id HAVING bool_or(cleared)
