SELECT run_date, coalesce(run_state, 'IDLE') AS run_state, count(*) AS run_count,
       count(DISTINCT deployment_id) AS deployment_count, sum(coalesce(tick_count, 0))::BIGINT AS ticks_sent,
       count(*) FILTER (etl_run_id = 'FAILED_TO_START') AS failed_builds,
       avg(startup_us) / 1e6 AS avg_startup_seconds
FROM run_records
GROUP BY 1, 2
