SELECT message_id, symbol, event_ts, price, volume, bid, ask, spread, source
FROM checked_messages
WHERE reject_reason IS NULL
