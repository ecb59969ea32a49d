SELECT symbol, ts AS event_timestamp, trade_date, hour(ts)::INT AS trade_hour, minute(ts)::INT AS trade_minute,
       price_usd::DOUBLE AS price_usd, volume, number_field(bid) AS bid, number_field(ask) AS ask,
       usd_field(mid_price)::DOUBLE AS mid_price_usd, number_field(spread) AS spread,
       number_field(spread_bps) AS spread_bps, text_field(source) AS source
FROM tick_records
