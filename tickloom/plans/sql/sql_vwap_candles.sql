SELECT symbol, usd_field(vwap)::DOUBLE AS vwap_usd, usd_field(high)::DOUBLE AS high_usd,
       usd_field(low)::DOUBLE AS low_usd, total_volume
FROM vwap_records
ORDER BY symbol, window_start NULLS LAST
