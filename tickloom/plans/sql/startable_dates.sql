WITH candidates AS (
    SELECT make_timestamp(epoch_us(event_ts))::DATE AS trade_date, count(*) AS tick_count
    FROM raw_ticks WHERE event_ts IS NOT NULL GROUP BY 1
)
SELECT *, (SELECT count(*) FROM run_records WHERE run_date = trade_date) AS run_count
FROM candidates
WHERE trade_date NOT IN (SELECT run_date FROM run_records WHERE run_state IN ('STARTING', 'RUNNING'))
