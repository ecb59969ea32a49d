-- Each run with the last value that was set for each attribute.
SELECT deployment_id, run_id,
       any_value(COLUMNS(* EXCLUDE (deployment_id, run_id, update_id, updated_at))
                 ORDER BY updated_at DESC, update_id DESC),
       make_timestamp(epoch_us(min(updated_at)))::DATE AS run_date,
       make_timestamp(epoch_us(max(updated_at))) AS last_write,
       make_timestamp(epoch_us(max(updated_at) FILTER (last_prices IS NOT NULL))) AS saved_at,
       epoch_us(min(updated_at) FILTER (run_state = 'RUNNING'))
       - epoch_us(min(updated_at) FILTER (run_state = 'STARTING')) AS startup_us
FROM run_updates
GROUP BY deployment_id, run_id
