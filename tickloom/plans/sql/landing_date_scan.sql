WITH asked AS (
    SELECT unnest(['enriched-ticks', 'vwap-ticks', 'alerts']) AS topic,
           DATE '2024-12-26' + day::INT AS trade_date
    FROM range(12) AS days(day)
)
SELECT topic, trade_date AS landing_date, count(record_id) AS record_count,
       count(*) FILTER (NOT is_valid) AS incomplete_count, count(record_id) = 0 AS is_empty
FROM asked LEFT JOIN result_records USING (topic, trade_date)
GROUP BY topic, trade_date
