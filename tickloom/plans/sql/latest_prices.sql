WITH trades AS (
    SELECT DISTINCT ON (symbol) symbol, tick_id AS last_tick_id, event_ts AS last_ts,
           price::DOUBLE AS last_price
    FROM usable_ticks ORDER BY event_us DESC, tick_id DESC
), quotes AS (
    SELECT DISTINCT ON (symbol) symbol, bid::DOUBLE AS last_bid, ask::DOUBLE AS last_ask, event_ts AS quote_ts
    FROM usable_ticks WHERE bid IS NOT NULL AND ask IS NOT NULL ORDER BY event_us DESC, tick_id DESC
)
SELECT * FROM trades LEFT JOIN quotes USING (symbol)
