WITH trades AS (SELECT * FROM usable_ticks WHERE price > 0), finished AS (
    SELECT symbol, make_timestamp((bar + 1) * 10000000) AS window_end,
           rounded(sum(units * volume); sum(volume); 0)::HUGEINT AS vwap_units
    FROM trades GROUP BY symbol, bar HAVING sum(volume) > 0
)
SELECT tick_id, t.symbol, event_ts, price::DOUBLE AS price, window_end, vwap_units / 10000 AS last_vwap,
       rounded((units - vwap_units) * 10000; vwap_units; 4) AS deviation_bps
FROM trades t
ASOF LEFT JOIN finished f ON t.symbol = f.symbol AND t.event_ts >= f.window_end
