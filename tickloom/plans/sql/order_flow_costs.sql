WITH steps AS (
    SELECT *, if(bid > 0 AND ask >= bid, (bid::DECIMAL(30, 4) + ask) * 0.5, NULL) AS mid,
           nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY event_us, tick_id)), 0) AS change
    FROM usable_ticks WHERE price > 0
), signed AS (
    SELECT *, event_us + 10000000 AS later_us,
           coalesce(nullif(sign(price - mid), 0),
                    last_value(change IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY event_us, tick_id), 0) AS side
    FROM steps
), mids AS (
    SELECT symbol, event_us AS later_us, arg_max(mid, tick_id) AS later FROM steps WHERE mid IS NOT NULL GROUP BY ALL
)
SELECT trade_date, symbol,
       sum(if(side = 1, volume, 0))::BIGINT AS buy_volume,
       sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
       sum(if(side = 0, volume, 0))::BIGINT AS unsigned_volume,
       sum((price - mid)::DOUBLE / mid * side * volume) * 20000 / nullif(sum(volume) FILTER (mid IS NOT NULL), 0)
           AS effective_bps,
       sum((later - mid)::DOUBLE / mid * side * volume) * 20000 / nullif(sum(volume) FILTER (mid IS NOT NULL), 0)
           AS impact_bps
FROM signed ASOF LEFT JOIN mids USING (symbol, later_us)
GROUP BY ALL
