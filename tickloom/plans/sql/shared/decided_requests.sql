WITH documents AS (
    SELECT DISTINCT request_id, deployment_id, request_kind,
           make_timestamp(epoch_us(requested_at)) AS requested_at,
           if(try(json_type(payload)) = 'OBJECT', payload, NULL)::JSON AS doc
    FROM run_requests
    WHERE request_kind IN ('START', 'STOP', 'COMPLETE', 'FAIL')
), decided AS (
    SELECT *, nullif(text_field(run_id), '') AS own_id,
           request_kind = 'START' AND lag(request_kind, 1, '') OVER (
               PARTITION BY deployment_id ORDER BY requested_at, request_id) <> 'START' AS accepted
    FROM documents
)
SELECT *, last_value(if(accepted, coalesce(own_id, 'unknown'), NULL) IGNORE NULLS) OVER (
              PARTITION BY deployment_id ORDER BY requested_at, request_id) AS latest_id
FROM decided
