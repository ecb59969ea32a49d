WITH surrounded AS (
    SELECT *, list_sort(list(units) OVER (PARTITION BY symbol, trade_date ORDER BY event_us, tick_id
                                          ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS nearby
    FROM usable_ticks WHERE price > 0
), centred AS (
    SELECT *, nearby[(len(nearby) + 1) // 2] + nearby[len(nearby) // 2 + 1] AS twice_median FROM surrounded
)
SELECT tick_id, symbol, event_ts, price::DOUBLE AS price, twice_median::DOUBLE / 20000 AS median_price,
       if(len(nearby) >= 3 AND abs(2 * units - twice_median) * 50 >= twice_median, 'off_market', 'kept') AS verdict
FROM centred
UNION ALL
SELECT tick_id, symbol, event_ts, 0, NULL, 'zero_price' FROM usable_ticks WHERE price = 0
