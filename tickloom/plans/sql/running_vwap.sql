SELECT tick_id, symbol, event_ts, (sum(volume) OVER span)::BIGINT AS cum_volume,
       coalesce(sum(units * volume) OVER span / nullif(sum(volume) OVER span, 0) / 10000, 0) AS running_vwap,
       sign(units * sum(volume) OVER span - sum(units * volume) OVER span)::INT AS side
FROM usable_ticks
WINDOW span AS (PARTITION BY symbol, trade_date ORDER BY event_us, tick_id)
