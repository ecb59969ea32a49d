WITH days AS (
    SELECT trade_date, symbol, first(units ORDER BY event_us, tick_id) AS open_units,
           last(units ORDER BY event_us, tick_id) AS close_units, max(price)::DOUBLE AS high_price,
           min(price)::DOUBLE AS low_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
    FROM usable_ticks GROUP BY ALL
)
SELECT trade_date, symbol, sector, open_units / 10000 AS open_price, high_price, low_price,
       close_units / 10000 AS close_price, total_volume, tick_count,
       rounded((close_units - open_units) * 100; open_units; 4) AS session_return
FROM days LEFT JOIN listed_symbols USING (symbol)
