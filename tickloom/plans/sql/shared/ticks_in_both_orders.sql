-- Each tick once in event-time order ('replay') and once in arrival order ('live'), with the price
-- and the average volume that a detector has on meeting it.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER history AS step, lag(units) OVER history AS prev_units
    FROM (SELECT *, 'replay' AS ordering, event_ts AS met_at FROM usable_ticks
          UNION ALL SELECT *, 'live', received_at FROM usable_ticks)
    WINDOW history AS (PARTITION BY ordering, symbol ORDER BY met_at, tick_id)
), averages AS (
    SELECT ordering, symbol, step, volume::DOUBLE AS prior_avg, volume::DOUBLE AS new_avg
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.ordering, n.symbol, n.step, if(a.new_avg > 0, a.new_avg, n.volume),
           if(a.new_avg > 0, 0.9 * a.new_avg + 0.1 * n.volume::DOUBLE, n.volume)
    FROM averages a
    JOIN numbered n ON n.ordering = a.ordering AND n.symbol = a.symbol AND n.step = a.step + 1
)
SELECT *, if(prior_avg > 0, volume / prior_avg, 1) AS volume_ratio,
       coalesce(prev_units > 0 AND abs(units - prev_units) * 50 >= prev_units, false) AS is_price_spike
FROM numbered JOIN averages USING (ordering, symbol, step)
