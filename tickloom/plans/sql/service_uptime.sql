WITH writes AS (
    SELECT DISTINCT deployment_id, update_id, epoch_us(updated_at) AS at_us, run_state, stopped_services
    FROM run_updates
), switched AS (
    SELECT *, CASE WHEN list_contains(stopped_services, service) THEN false
                   WHEN run_state = 'STARTING' THEN true END AS switch
    FROM writes, unnest(['broker', 'lander', 'stream-lead', 'stream-worker']) AS services(service)
), states AS (
    SELECT *, coalesce(last_value(switch IGNORE NULLS) OVER history, false) AS is_on,
           coalesce(last_value(run_state IGNORE NULLS) OVER history IN ('STARTING', 'RUNNING'), false) AS is_busy,
           coalesce(lead(at_us) OVER history, max(at_us) OVER ()) - at_us AS lasts_us
    FROM switched
    WINDOW history AS (PARTITION BY deployment_id, service ORDER BY at_us, update_id)
), steps AS (
    SELECT *, lag(is_on, 1, false) OVER (PARTITION BY deployment_id, service ORDER BY at_us, update_id) AS was_on
    FROM states
)
SELECT deployment_id, service, count(*) FILTER (run_state = 'STARTING' AND NOT was_on) AS start_count,
       sum(if(is_on, lasts_us, 0))::BIGINT AS on_us, sum(if(is_on AND NOT is_busy, lasts_us, 0))::BIGINT AS idle_us,
       last(is_on ORDER BY at_us, update_id) AS still_on
FROM steps GROUP BY ALL
