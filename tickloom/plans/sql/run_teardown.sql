SELECT request_id, deployment_id, coalesce(own_id, latest_id, 'unknown') AS run_id,
       if(request_kind = 'STOP', 'STOPPED', 'COMPLETED') AS final_state,
       requested_at::DATE AS processing_date, request_kind = 'COMPLETE' AS build_triggered
FROM decided_requests
WHERE request_kind IN ('STOP', 'COMPLETE')
