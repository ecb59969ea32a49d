WITH minutes AS (
    SELECT symbol, hour(event_ts)::INT AS trade_hour, minute(event_ts)::INT AS trade_minute,
           sum(volume)::BIGINT AS total_volume, count(DISTINCT trade_date) AS active_days
    FROM usable_ticks GROUP BY ALL
)
SELECT *, total_volume / nullif(sum(total_volume) OVER whole, 0) AS volume_share,
       sum(total_volume) OVER (whole ORDER BY trade_hour, trade_minute)
       / nullif(sum(total_volume) OVER whole, 0) AS cumulative_share
FROM minutes
WINDOW whole AS (PARTITION BY symbol)
