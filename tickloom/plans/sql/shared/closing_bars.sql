SELECT symbol, bar, last(units ORDER BY event_us, tick_id) AS close_units,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM usable_ticks
WHERE price > 0
GROUP BY symbol, bar
