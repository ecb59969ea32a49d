SELECT symbol, trade_date, window_start AS window_start_ts, instant_field(window_end) AS window_end_ts,
       usd_field(vwap)::DOUBLE AS vwap_usd, usd_field(high)::DOUBLE AS high_usd,
       usd_field(low)::DOUBLE AS low_usd, total_volume, tick_count
FROM vwap_records
