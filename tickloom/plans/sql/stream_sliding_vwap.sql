SELECT symbol,
       make_timestamp(first_bar * 10000000) AS window_start,
       make_timestamp((first_bar + 6) * 10000000) AS window_end,
       coalesce(rounded(sum(units * volume); sum(volume) * 10000; 4), 0) AS vwap,
       max(price)::DOUBLE AS high, min(price)::DOUBLE AS low,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM (SELECT *, bar - unnest(range(6)) AS first_bar FROM usable_ticks)
GROUP BY symbol, first_bar
