SELECT symbol,
       make_timestamp(bar * 10000000) AS window_start,
       make_timestamp((bar + 1) * 10000000) AS window_end,
       coalesce(rounded(sum(units * volume); sum(volume) * 10000; 4), 0) AS vwap,
       max(price)::DOUBLE AS high, min(price)::DOUBLE AS low,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM usable_ticks
GROUP BY symbol, bar
