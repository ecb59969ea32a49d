-- Every raw message with its typed fields and, if it is no valid tick, the reason.
WITH documents AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL)::JSON AS doc FROM tick_messages
), typed AS (
    SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, payload, doc,
           text_field(symbol) AS symbol, instant_field(timestamp) AS event_ts,
           loose_number_field(price) AS price, loose_number_field(volume) AS quantity,
           loose_number_field(bid) AS bid, loose_number_field(ask) AS ask,
           loose_number_field(spread) AS spread, text_field(source) AS source
    FROM documents
)
SELECT *, try_cast(trunc(quantity) AS BIGINT) AS volume,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN (price >= 0 AND price < 1e14) IS NOT TRUE THEN 'bad_price'
            WHEN (quantity >= 0 AND quantity < 1e14) IS NOT TRUE THEN 'bad_volume'
       END AS reject_reason
FROM typed
