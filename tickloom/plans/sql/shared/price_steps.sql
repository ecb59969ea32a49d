-- Each tick with its symbol's previous one in event-time order.
SELECT *, lag(units) OVER history AS prev_units, event_us - lag(event_us) OVER history AS gap_us
FROM usable_ticks
WINDOW history AS (PARTITION BY symbol ORDER BY event_us, tick_id)
