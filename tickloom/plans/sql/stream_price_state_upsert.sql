WITH newest AS (
    SELECT DISTINCT ON (symbol) symbol, price, event_ts, tick_id
    FROM usable_ticks ORDER BY event_us DESC, tick_id DESC
), compared AS (
    SELECT *, updated_at IS NULL OR coalesce(epoch_us(event_ts) >= epoch_us(updated_at), false) AS tick_wins
    FROM price_state FULL JOIN newest USING (symbol)
)
SELECT symbol, if(tick_wins, price, last_price) AS last_price,
       if(tick_wins, event_ts, make_timestamp(epoch_us(updated_at))) AS updated_at,
       if(tick_wins, tick_id, NULL) AS last_tick_id
FROM compared
