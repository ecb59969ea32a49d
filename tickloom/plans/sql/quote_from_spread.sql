SELECT tick_id, symbol, price::DOUBLE AS price, spread::DOUBLE AS spread,
       coalesce(bid, round(price - spread::DECIMAL(30, 4) * 0.5, 4))::DOUBLE AS bid,
       coalesce(ask, round(price + spread::DECIMAL(30, 4) * 0.5, 4))::DOUBLE AS ask,
       CASE WHEN bid IS NOT NULL THEN 'ask' WHEN ask IS NOT NULL THEN 'bid' ELSE 'both' END AS rebuilt
FROM usable_ticks
WHERE spread >= 0 AND (bid IS NULL OR ask IS NULL)
