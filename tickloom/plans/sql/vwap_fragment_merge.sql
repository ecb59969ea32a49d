WITH fragments AS (
    SELECT *, (number_field(vwap)::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS nanos
    FROM vwap_records
)
SELECT symbol, window_start, count(*) AS fragment_count,
       coalesce(rounded(sum(nanos * total_volume); sum(total_volume) * 1000000000; 4), 0) AS vwap,
       max(number_field(high)) AS high, min(number_field(low)) AS low,
       sum(total_volume)::BIGINT AS total_volume, sum(tick_count)::BIGINT AS tick_count
FROM fragments
WHERE window_start IS NOT NULL AND nanos IS NOT NULL AND total_volume >= 0 AND tick_count >= 0
GROUP BY symbol, window_start
