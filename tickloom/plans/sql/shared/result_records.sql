-- The records of the result topics, once each; doc is null unless the payload is a JSON object.
WITH documents AS (
    SELECT DISTINCT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL)::JSON AS doc
    FROM processed_messages
    WHERE topic IN ('enriched-ticks', 'vwap-ticks', 'alerts')
), typed AS (
    SELECT record_id, topic, payload, doc, make_timestamp(epoch_us(received_at)) AS received_at,
           text_field(symbol) AS symbol, instant_field(timestamp) AS ts,
           number_field(price) AS price, integer_field(volume) AS volume,
           text_field(alert_type) AS alert_type
    FROM documents
)
SELECT *, ts::DATE AS trade_date,
       coalesce(symbol <> '', false) AND ts IS NOT NULL
       AND (topic <> 'enriched-ticks' OR price IS NOT NULL AND volume IS NOT NULL)
       AND (topic <> 'alerts' OR alert_type IS NOT NULL) AS is_valid
FROM typed
