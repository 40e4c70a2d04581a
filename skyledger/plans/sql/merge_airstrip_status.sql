WITH notice AS (
    SELECT airstrip_id, request_id, new_state,
        lag(new_state) OVER (PARTITION BY airstrip_id ORDER BY request_id) AS old_state
    FROM request WHERE kind = 'set_airstrip_status' AND new_state IN ('free', 'not_free')
)
SELECT airstrip_id, current_status AS status_before,
    coalesce(arg_max(new_state, request_id), current_status) AS status_after, max(request_id) AS last_request_id,
    count(*) FILTER (new_state <> coalesce(old_state, current_status)) AS changes
FROM airstrip LEFT JOIN notice USING (airstrip_id) GROUP BY airstrip_id, current_status
