WITH ended AS (SELECT *, coalesce(next_start, (SELECT now FROM anchor)) AS end_time FROM episode)
SELECT airliner_id, start_time, end_time, status,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds, positions, next_start IS NULL AS is_current
FROM ended
