SELECT a.record_id, a.symbol, a.alert_type, a.ts AS alert_ts, count(t.record_id) AS tick_count,
       coalesce(sum(t.volume), 0)::BIGINT AS total_volume, max(t.price) AS high_price, min(t.price) AS low_price
FROM alert_records a
LEFT JOIN tick_records t ON t.symbol = a.symbol AND t.ts BETWEEN a.ts - INTERVAL 10 SECOND AND a.ts
GROUP BY 1, 2, 3, 4
