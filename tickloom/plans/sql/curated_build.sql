WITH counts AS (
    SELECT trade_date, symbol, count(*) FILTER (topic = 'enriched-ticks') AS tick_rows,
           count(*) FILTER (topic = 'vwap-ticks') AS vwap_rows, count(*) FILTER (topic = 'alerts') AS alert_rows
    FROM result_records
    WHERE is_valid AND trade_date = DATE '2024-12-30'
    GROUP BY ALL
)
SELECT trade_date, symbol, sector, tick_rows, vwap_rows, alert_rows, total_volume,
       open_usd::DOUBLE AS open_price, close_usd::DOUBLE AS close_price
FROM counts LEFT JOIN record_days USING (trade_date, symbol) LEFT JOIN listed_symbols USING (symbol)
