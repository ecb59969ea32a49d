-- The date and symbol of every row of the four dated tables.
SELECT 'fact_tick_events' AS table_name, trade_date, symbol FROM tick_records
UNION ALL SELECT 'fact_vwap', trade_date, symbol FROM vwap_records
UNION ALL SELECT 'agg_alerts', trade_date, symbol FROM alert_records
UNION ALL SELECT 'agg_daily_summary', trade_date, symbol FROM record_days
