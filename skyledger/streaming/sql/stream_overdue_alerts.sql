WITH change AS (
    SELECT * FROM fresh QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY airliner_id ORDER BY time)
), run AS (
    SELECT *, lead(time) OVER (PARTITION BY airliner_id ORDER BY time) AS ended_at FROM change
)
SELECT airliner_id, time AS waiting_since, ended_at FROM run
WHERE status = 'waiting_to_be_checked_by_a_mechanic'
  AND coalesce(ended_at, (SELECT now FROM anchor)) > time + INTERVAL 12 HOUR
