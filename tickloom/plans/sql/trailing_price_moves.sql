WITH pasts AS (
    SELECT *, min(units) OVER past AS low_units, max(units) OVER past AS high_units,
           count(*) OVER past AS past_ticks
    FROM usable_ticks
    WHERE price > 0
    WINDOW past AS (PARTITION BY symbol ORDER BY event_us RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING)
), checked AS (
    SELECT *, units * 100 >= low_units * 102 AS is_up, units * 100 <= high_units * 98 AS is_down FROM pasts
)
SELECT tick_id, symbol, event_ts, price::DOUBLE AS price, low_units / 10000 AS past_low,
       high_units / 10000 AS past_high, past_ticks,
       CASE WHEN NOT is_down THEN 'up' WHEN NOT is_up THEN 'down' ELSE 'both' END AS direction
FROM checked
WHERE is_up OR is_down
