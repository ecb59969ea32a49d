SELECT message_id, symbol, event_ts, rounded(bid_nanos + ask_nanos; 2000000000; 4) AS mid_price,
       if(bid_nanos + ask_nanos > 0,
          rounded((ask_nanos - bid_nanos) * 20000; bid_nanos + ask_nanos; 4), 0) AS spread_bps,
       'enriched_tick' AS record_type,
       coalesce(array_to_string(list_sort(list_filter(list_distinct(json_keys(doc)), lambda name: name NOT IN (
           'symbol', 'timestamp', 'price', 'volume', 'bid', 'ask', 'spread', 'source',
           'mid_price', 'spread_bps', 'record_type', 'ingested_at'))), ','), '') AS extra_fields
FROM message_ticks
