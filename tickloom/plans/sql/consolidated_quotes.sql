WITH quotes AS (
    SELECT tick_id, symbol, epoch_us(event_ts) AS event_us, bid, ask, coalesce(source, 'unknown') AS feed,
           row_number() OVER (PARTITION BY symbol ORDER BY event_ts, tick_id) AS step
    FROM raw_ticks WHERE symbol <> '' AND event_ts IS NOT NULL AND bid > 0 AND ask >= bid
), standing AS (
    SELECT tick.tick_id, tick.symbol, tick.event_us, quote.feed, quote.bid, quote.ask, quote.step
    FROM quotes tick JOIN quotes quote
      ON quote.symbol = tick.symbol AND quote.step <= tick.step AND quote.event_us >= tick.event_us - 10000000
    QUALIFY quote.step = max(quote.step) OVER (PARTITION BY tick.tick_id, quote.feed)
)
SELECT tick_id, symbol, make_timestamp(event_us) AS event_ts, count(*)::INT AS feed_count,
       max(bid) AS best_bid, min(ask) AS best_ask,
       first(feed ORDER BY bid DESC, step DESC) AS bid_source, first(feed ORDER BY ask, step DESC) AS ask_source,
       CASE WHEN best_bid < best_ask THEN 'normal' WHEN best_bid = best_ask THEN 'locked' ELSE 'crossed' END
           AS market_state
FROM standing GROUP BY tick_id, symbol, event_us
