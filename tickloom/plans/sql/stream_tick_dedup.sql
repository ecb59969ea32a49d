SELECT tick_id, symbol, event_ts, price::DOUBLE AS price, volume, bid::DOUBLE AS bid, ask::DOUBLE AS ask,
       spread::DOUBLE AS spread, source, received_at
FROM usable_ticks t
QUALIFY row_number() OVER (PARTITION BY symbol, event_us, t.price, volume, t.bid, t.ask, t.spread, source
                           ORDER BY received_at, tick_id) = 1
