-- Usable ticks, with times in microseconds and prices in whole ten-thousandths for exact sums.
SELECT tick_id, symbol, price, volume, bid, ask, spread, source,
       epoch_us(event_ts) AS event_us,
       make_timestamp(event_us) AS event_ts,
       make_timestamp(epoch_us(received_at)) AS received_at,
       make_timestamp(event_us)::DATE AS trade_date,
       floor(event_us / 1e7)::BIGINT AS bar,
       (price::DECIMAL(30, 4) * 10000)::HUGEINT AS units
FROM raw_ticks
WHERE symbol <> '' AND raw_ticks.event_ts IS NOT NULL AND price >= 0 AND volume >= 0
