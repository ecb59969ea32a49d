SELECT trade_date, coalesce(sector, 'Unknown') AS sector,
       count(*) FILTER (topic <> 'alerts') AS tick_count,
       count(*) FILTER (topic = 'alerts') AS alert_count,
       count(*) FILTER (topic = 'alerts' AND alert_type = 'PRICE_SPIKE') AS price_alerts,
       count(*) FILTER (topic = 'alerts' AND alert_type = 'VOLUME_SPIKE') AS volume_alerts,
       count(*) FILTER (topic = 'alerts' AND text_field(severity) = 'HIGH') AS high_alerts,
       1000 * alert_count / nullif(tick_count, 0) AS alerts_per_1000_ticks
FROM result_records LEFT JOIN listed_symbols USING (symbol)
WHERE is_valid AND topic <> 'vwap-ticks'
GROUP BY 1, 2
