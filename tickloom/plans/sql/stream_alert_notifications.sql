WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT record_id, symbol, alert_type, received_at, ts AS alert_ts, severity,
           row_number() OVER (PARTITION BY symbol, alert_type ORDER BY received_at, record_id) AS step
    FROM alert_records
), walk AS (
    SELECT symbol, alert_type, step, received_at AS notified_at, true AS notified FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.symbol, n.alert_type, n.step,
           if(received_at >= notified_at + INTERVAL 60 SECOND, received_at, notified_at),
           received_at >= notified_at + INTERVAL 60 SECOND
    FROM walk w JOIN numbered n ON n.symbol = w.symbol AND n.alert_type = w.alert_type AND n.step = w.step + 1
)
SELECT record_id, symbol, alert_type, received_at, alert_ts, severity,
       step - 1 - lag(step, 1, 0) OVER (PARTITION BY symbol, alert_type ORDER BY step) AS suppressed_before
FROM numbered JOIN walk USING (symbol, alert_type, step)
WHERE notified
