SELECT topic, trade_date AS landing_date, count(*) AS record_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM result_records
WHERE ts IS NOT NULL
GROUP BY ALL
