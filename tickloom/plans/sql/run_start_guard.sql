SELECT request_id, deployment_id, requested_at, coalesce(own_id, 'unknown') AS run_id, accepted,
       if(accepted, NULL, latest_id) AS blocking_run_id
FROM decided_requests
WHERE request_kind = 'START'
