WITH RECURSIVE volumes AS MATERIALIZED (
    SELECT symbol, step, volume FROM message_ticks
), averages AS (
    SELECT symbol, step, 1::DOUBLE AS ratio, volume::DOUBLE AS average FROM volumes WHERE step = 1
    UNION ALL
    SELECT v.symbol, v.step, if(average > 0, volume / average, 1),
           if(average > 0, 0.9 * average + 0.1 * volume::DOUBLE, volume)
    FROM averages a JOIN volumes v ON v.symbol = a.symbol AND v.step = a.step + 1
)
SELECT 'enriched_tick' AS kind, symbol, event_ts AS record_ts, message_id,
       rounded(bid_nanos + ask_nanos; 2000000000; 4) AS measure
FROM message_ticks
UNION ALL
SELECT '10s_vwap', symbol, make_timestamp(bar * 10000000), NULL,
       coalesce(rounded(sum(nanos * volume); sum(volume) * 1000000000; 4), 0)
FROM message_ticks GROUP BY symbol, bar
UNION ALL
SELECT 'PRICE_SPIKE', symbol, event_ts, message_id, rounded(abs(nanos - prev_nanos) * 100; prev_nanos; 4)
FROM message_ticks WHERE prev_nanos > 0 AND abs(nanos - prev_nanos) * 50 >= prev_nanos
UNION ALL
SELECT 'VOLUME_SPIKE', symbol, event_ts, message_id, floor((ratio + 1e-9) * 100 + 0.5) / 100
FROM message_ticks JOIN averages USING (symbol, step) WHERE ratio >= 5 - 1e-9
