SELECT symbol, price_usd::DOUBLE AS price_usd, volume, number_field(spread_bps) AS spread_bps
FROM tick_records
WHERE symbol = 'QVEXO'
ORDER BY ts
