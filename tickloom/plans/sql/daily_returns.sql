WITH days AS (
    SELECT *, lag(close_units) OVER history AS prev_units,
           avg(close_units / 10000) OVER (history ROWS 4 PRECEDING) AS avg_close_5d,
           avg(total_volume) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS usual_volume
    FROM priced_days
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close_units / 10000 AS close_price, total_volume, prev_units / 10000 AS prev_close,
       rounded((open_units - prev_units) * 100; prev_units; 4) AS gap_pct,
       rounded((close_units - prev_units) * 100; prev_units; 4) AS return_pct,
       avg_close_5d, total_volume / nullif(usual_volume, 0) AS relative_volume
FROM days
