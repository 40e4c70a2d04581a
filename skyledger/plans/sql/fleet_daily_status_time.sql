WITH span AS (
    SELECT airliner_id, status, time,
        coalesce(lead(time) OVER (PARTITION BY airliner_id ORDER BY time), (SELECT now FROM anchor)) AS until
    FROM kept
), daily AS (
    SELECT *, unnest(generate_series(time::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM span
), share AS (
    SELECT *, epoch_us(least(until, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(time, midnight)) AS micros
    FROM daily
)
SELECT airport_id, midnight::DATE AS status_date, status, sum(micros) / 3.6e9 AS hours,
    count(DISTINCT airliner_id) AS airliners
FROM share JOIN airliner USING (airliner_id) WHERE micros > 0 GROUP BY airport_id, status_date, status
