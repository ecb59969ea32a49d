WITH steps AS (
    SELECT *, ln(units / lag(units) OVER so_far) AS step,
           (max(units) OVER so_far - units) / max(units) OVER so_far AS drawdown
    FROM usable_ticks
    WHERE price > 0
    WINDOW so_far AS (PARTITION BY trade_date, symbol ORDER BY event_us, tick_id)
)
SELECT trade_date, symbol, count(*) AS tick_count, sqrt(coalesce(sum(step * step), 0)) AS realized_vol,
       max(drawdown) * 100 AS max_drawdown_pct,
       first(event_ts ORDER BY drawdown DESC, event_us) FILTER (drawdown > 0) AS trough_ts
FROM steps
GROUP BY trade_date, symbol
