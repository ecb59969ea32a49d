WITH marked AS (
    SELECT *, bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY symbol ORDER BY received_at, tick_id) AS opens
    FROM usable_ticks
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY symbol ORDER BY received_at, tick_id)::BIGINT AS fragment_no
    FROM marked
)
SELECT symbol, fragment_no, make_timestamp(bar * 10000000) AS window_start,
       coalesce(rounded(sum(units * volume); sum(volume) * 10000; 4), 0) AS vwap,
       max(price)::DOUBLE AS high, min(price)::DOUBLE AS low,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM numbered
GROUP BY symbol, fragment_no, bar
