"""SQL reports on the registered curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.jobs.catalog import Database
from tickloom.sinks.curated import CURATED_TABLES

DAILY_SUMMARIES_SQL = "SELECT * FROM {agg_daily_summary} ORDER BY symbol, trade_date"

ALERTS_BY_TIME_SQL = "SELECT * FROM {agg_alerts} ORDER BY alert_timestamp"

SYMBOL_TICKS_SQL = """
    SELECT symbol, price_usd, volume, spread_bps
    FROM {fact_tick_events}
    WHERE symbol = :symbol
    ORDER BY event_timestamp
"""

VWAP_CANDLES_SQL = """
    SELECT symbol, vwap_usd, high_usd, low_usd, total_volume
    FROM {fact_vwap}
    ORDER BY symbol, window_start_ts NULLS LAST
"""

# Row counts and daily summary per symbol for one trade date.
BUILD_OVERVIEW_SQL = """
    WITH records AS (
        SELECT trade_date, symbol, 'tick' AS kind FROM {fact_tick_events}
        UNION ALL SELECT trade_date, symbol, 'vwap' FROM {fact_vwap}
        UNION ALL SELECT trade_date, symbol, 'alert' FROM {agg_alerts}
    ), counts AS (
        SELECT trade_date, symbol,
               count_if(kind = 'tick') AS tick_rows,
               count_if(kind = 'vwap') AS vwap_rows,
               count_if(kind = 'alert') AS alert_rows
        FROM records
        WHERE trade_date = :trade_date
        GROUP BY trade_date, symbol
    )
    SELECT trade_date, symbol, sector, tick_rows, vwap_rows, alert_rows,
           total_volume, open_price, close_price
    FROM counts
    LEFT JOIN {agg_daily_summary} USING (trade_date, symbol)
    LEFT JOIN {dim_symbols} USING (symbol)
"""

# Daily summary, VWAP statistics and price alert count per symbol and trade date.
TRADING_DAYS_SQL = """
    WITH window_days AS (
        SELECT trade_date, symbol, count(DISTINCT window_start_ts) AS vwap_windows, max(vwap_usd) AS max_vwap
        FROM {fact_vwap}
        GROUP BY trade_date, symbol
    ), alert_days AS (
        SELECT trade_date, symbol, count(*) AS price_alerts
        FROM {agg_alerts}
        WHERE alert_type = 'PRICE_SPIKE'
        GROUP BY trade_date, symbol
    )
    SELECT trade_date, symbol, sector, tick_count, total_volume, open_price, close_price,
           vwap_windows, max_vwap, coalesce(price_alerts, 0) AS price_alerts
    FROM {agg_daily_summary}
    LEFT JOIN window_days USING (trade_date, symbol)
    LEFT JOIN alert_days USING (trade_date, symbol)
    LEFT JOIN {dim_symbols} USING (symbol)
"""


def run_report(database: Database, sql: str, **parameters: object) -> DataFrame:
    """Run a SQL template where ``{table}`` refers to a curated table and ``:name`` to a bound parameter."""
    table_names = {table.name: database.table(table.name) for table in CURATED_TABLES}
    return database.spark.sql(sql.format(**table_names), args=parameters)
