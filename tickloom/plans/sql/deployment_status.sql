SELECT deployment_id, run_id, run_state, run_state IN ('STARTING', 'RUNNING') AS is_active,
       progress_pct, elapsed_seconds, symbol, last_price
FROM run_reports LEFT JOIN run_prices USING (deployment_id, run_id)
WHERE is_current
