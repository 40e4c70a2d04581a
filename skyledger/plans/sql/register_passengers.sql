WITH booking AS (
    SELECT bundle_id, generate_subscripts(passengers, 1) AS seat_no, unnest(passengers, recursive := true) FROM bundle
), booked AS (
    SELECT *, count(*) OVER (PARTITION BY passport_number) AS bookings FROM booking
    WHERE lastname IS NOT NULL AND firstname IS NOT NULL AND citizenship IS NOT NULL AND length(passport_number) <= 20
    QUALIFY row_number() OVER (PARTITION BY passport_number ORDER BY bundle_id, seat_no) = 1
), holder AS (
    SELECT * FROM passenger QUALIFY passenger_id = min(passenger_id) OVER (PARTITION BY passport_number)
)
SELECT passport_number,
    coalesce(h.passenger_id, (SELECT coalesce(max(passenger_id), 0) FROM passenger)
        + row_number() OVER (PARTITION BY h.passenger_id IS NULL ORDER BY bundle_id, seat_no)) AS passenger_id,
    h.passenger_id IS NULL AS is_new, coalesce(h.lastname, b.lastname) AS lastname, bookings
FROM booked b LEFT JOIN holder h USING (passport_number)
