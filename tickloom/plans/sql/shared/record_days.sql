SELECT trade_date, symbol,
       first(price_usd ORDER BY ts, price_usd) AS open_usd,
       last(price_usd ORDER BY ts, price_usd) AS close_usd,
       max(price_usd) AS high_usd, min(price_usd) AS low_usd,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count,
       avg(price_usd) AS avg_price, avg(number_field(spread_bps)) AS avg_spread_bps
FROM tick_records
GROUP BY trade_date, symbol
