WITH RECURSIVE started AS (
    SELECT * FROM usable_ticks
    QUALIFY max(volume) OVER (PARTITION BY symbol ORDER BY event_us, tick_id) > 0
), numbered AS MATERIALIZED (
    SELECT symbol, volume, row_number() OVER (PARTITION BY symbol ORDER BY event_us, tick_id) AS step
    FROM started
), averages AS (
    SELECT symbol, unnest([2, 5, 10, 20, 50]) AS weight_pct, step, volume::DOUBLE AS average,
           NULL::DOUBLE AS miss
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.symbol, weight_pct, n.step, (1 - weight_pct / 100) * average + weight_pct / 100 * volume,
           abs(volume - average)
    FROM averages a JOIN numbered n ON n.symbol = a.symbol AND n.step = a.step + 1
), errors AS (
    SELECT symbol, weight_pct, count(*) AS scored_ticks, avg(miss) AS mean_abs_error,
           min(avg(miss)) OVER (PARTITION BY symbol) AS least_error
    FROM averages WHERE step > 1 GROUP BY symbol, weight_pct
)
SELECT * EXCLUDE (least_error),
       weight_pct = min(weight_pct) FILTER (mean_abs_error <= least_error * (1 + 1e-9))
                    OVER (PARTITION BY symbol) AS is_best
FROM errors
