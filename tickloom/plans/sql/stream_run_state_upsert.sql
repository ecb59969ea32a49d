SELECT deployment_id, run_id, run_state, tick_count, total_ticks, started_at, completed_at, etl_run_id,
       error_text, stopped_services, last_write AS updated_at
FROM run_records
