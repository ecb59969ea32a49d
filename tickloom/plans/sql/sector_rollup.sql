SELECT trade_date, coalesce(sector, 'Unknown') AS sector, count(DISTINCT symbol) AS symbol_count,
       count(*) AS tick_count, sum(volume)::BIGINT AS total_volume, sum(units * volume) / 10000 AS turnover,
       sum(units * volume) / nullif(sum(sum(units * volume)) OVER (PARTITION BY trade_date), 0) AS turnover_share
FROM usable_ticks LEFT JOIN listed_symbols USING (symbol)
GROUP BY 1, 2
