-- Each run with its defaults, its progress, and whether it is its deployment's current one.
WITH filled AS (
    SELECT * REPLACE (coalesce(tick_count, 0) AS tick_count, coalesce(total_ticks, 60) AS total_ticks),
           json_object('started_at', started_at) AS doc, max(last_write) OVER () AS report_time
    FROM run_records
), newest AS (
    SELECT deployment_id, last(run_id ORDER BY updated_at, update_id) AS current_run
    FROM run_updates GROUP BY deployment_id
)
SELECT deployment_id, run_id, coalesce(run_state, 'IDLE') AS run_state, tick_count, total_ticks,
       if(total_ticks > 0, rounded(tick_count::HUGEINT * 100; total_ticks; 1), 0) AS progress_pct,
       rounded(epoch_us(report_time) - epoch_us(instant_field(started_at)); 1000000; 1) AS elapsed_seconds,
       etl_run_id, error_text, run_id = current_run AS is_current
FROM filled JOIN newest USING (deployment_id)
