SELECT airliner_id, min(time) AS first_time, max(time) AS last_time,
    (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS span_seconds,
    coalesce((SELECT list(flight_id ORDER BY flight_id) FROM flight f WHERE f.airliner_id = k.airliner_id), [])
        AS flight_ids
FROM kept k WHERE status = 'waiting_to_be_checked_by_a_mechanic' GROUP BY airliner_id
