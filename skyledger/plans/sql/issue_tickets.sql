WITH seat AS (
    SELECT bundle_id, passengers, coalesce(len(passengers), 0) AS booked,
        unnest(generate_series(1, greatest(coalesce(len(passengers), 0), tickets_num)))::INT AS seat_no
    FROM bundle
)
SELECT (SELECT coalesce(max(ticket_number), 99999999) FROM flight_ticket)
        + row_number() OVER (ORDER BY bundle_id, seat_no) AS ticket_number,
    bundle_id, seat_no, seat_no <= booked AS sold, passengers[seat_no].passport_number AS passport_number
FROM seat
