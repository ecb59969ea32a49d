-- The valid raw messages, with prices in whole billionths.
WITH exact AS (
    SELECT *, floor(epoch_us(event_ts) / 1e7)::BIGINT AS bar,
           (price::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS nanos,
           (coalesce(bid, price)::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS bid_nanos,
           (coalesce(ask, price)::VARCHAR::DECIMAL(27, 9) * 1000000000)::HUGEINT AS ask_nanos
    FROM checked_messages
    WHERE reject_reason IS NULL
)
SELECT *, lag(nanos) OVER arrival AS prev_nanos, row_number() OVER arrival AS step
FROM exact
WINDOW arrival AS (PARTITION BY symbol ORDER BY received_at, message_id)
