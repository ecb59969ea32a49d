SELECT trade_date, symbol, open_usd::DOUBLE AS open_price, high_usd::DOUBLE AS high_price,
       low_usd::DOUBLE AS low_price, close_usd::DOUBLE AS close_price, total_volume, avg_price,
       avg_spread_bps, tick_count, (high_usd - low_usd)::DOUBLE AS price_range,
       rounded((high_usd - low_usd) * 1000000; open_usd * 10000; 4) AS price_range_pct,
       rounded((close_usd - open_usd) * 1000000; open_usd * 10000; 4) AS session_return
FROM record_days
ORDER BY symbol, trade_date
