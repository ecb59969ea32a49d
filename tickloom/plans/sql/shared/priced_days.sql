SELECT trade_date, symbol,
       first(units ORDER BY event_us, tick_id) AS open_units,
       last(units ORDER BY event_us, tick_id) AS close_units,
       sum(volume)::BIGINT AS total_volume
FROM usable_ticks
WHERE price > 0
GROUP BY trade_date, symbol
