SELECT trade_date, ts AS alert_timestamp, symbol, alert_type, severity, number_field(threshold) AS threshold,
       number_field(prev_price) AS prev_price, number_field(curr_price) AS curr_price,
       number_field(pct_change) AS pct_change, integer_field(curr_volume) AS curr_volume,
       number_field(avg_volume) AS avg_volume, number_field(volume_ratio) AS volume_ratio
FROM alert_records
ORDER BY ts
