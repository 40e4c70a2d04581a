WITH report AS (
    SELECT report_id, airliner_id, time, broken, count(*) AS deliveries FROM judged_position
    GROUP BY report_id, airliner_id, time, broken
), judged AS (
    SELECT *, CASE WHEN broken IS NOT NULL THEN broken
        WHEN airliner_id NOT IN (SELECT airliner_id FROM airliner) THEN 'reference'
        WHEN report_id NOT IN (SELECT report_id FROM kept) THEN 'duplicate' ELSE 'stored' END AS outcome
    FROM report
)
SELECT report_id, outcome, deliveries, if(outcome = 'stored', time::DATE, NULL) AS position_date FROM judged
