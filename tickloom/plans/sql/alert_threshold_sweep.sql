WITH trials AS (
    SELECT *, 'PRICE_SPIKE' AS alert_type, unnest([1, 2, 4, 8]) AS threshold FROM ticks_in_both_orders
    UNION ALL SELECT *, 'VOLUME_SPIKE', unnest([3, 5, 10]) FROM ticks_in_both_orders
), checked AS (
    SELECT *, if(alert_type = 'VOLUME_SPIKE', volume_ratio >= threshold - 1e-9,
                 prev_units > 0 AND abs(units - prev_units) * 100 >= prev_units * threshold) AS fires
    FROM trials WHERE ordering = 'replay'
)
SELECT trade_date, alert_type, threshold, count(*) FILTER (fires) AS alert_count,
       count(DISTINCT symbol) FILTER (fires) AS symbol_count
FROM checked
GROUP BY ALL
