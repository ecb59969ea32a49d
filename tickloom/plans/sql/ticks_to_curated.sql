WITH windows AS (
    SELECT event_ts::DATE AS trade_date, symbol,
           coalesce(rounded(sum(nanos * volume); sum(volume) * 1000000000; 4), 0) AS vwap
    FROM message_ticks GROUP BY trade_date, symbol, bar
), window_days AS (
    SELECT trade_date, symbol, count(*) AS vwap_windows, max(vwap) AS max_vwap FROM windows GROUP BY ALL
), days AS (
    SELECT event_ts::DATE AS trade_date, symbol, count(*) AS tick_count, sum(volume)::BIGINT AS total_volume,
           first(nanos ORDER BY event_ts, nanos) AS open_nanos,
           last(nanos ORDER BY event_ts, nanos) AS close_nanos,
           count(*) FILTER (prev_nanos > 0 AND abs(nanos - prev_nanos) * 50 >= prev_nanos) AS price_alerts
    FROM message_ticks GROUP BY ALL
)
SELECT trade_date, symbol, sector, tick_count, total_volume, rounded(open_nanos; 1000000000; 4) AS open_price,
       rounded(close_nanos; 1000000000; 4) AS close_price, vwap_windows, max_vwap, price_alerts
FROM days JOIN window_days USING (trade_date, symbol) LEFT JOIN listed_symbols USING (symbol)
