SELECT width_seconds, symbol,
       make_timestamp(floor(event_us / 1e6 / width_seconds)::BIGINT * width_seconds * 1000000) AS window_start,
       first(price ORDER BY event_us, tick_id)::DOUBLE AS open_price,
       max(price)::DOUBLE AS high_price, min(price)::DOUBLE AS low_price,
       last(price ORDER BY event_us, tick_id)::DOUBLE AS close_price,
       coalesce(rounded(sum(units * volume); sum(volume) * 10000; 4), 0) AS vwap,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS width_seconds FROM usable_ticks)
GROUP BY 1, 2, 3
