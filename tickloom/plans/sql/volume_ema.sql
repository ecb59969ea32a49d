SELECT tick_id, symbol, event_ts, volume, prior_avg, new_avg
FROM ticks_in_both_orders
WHERE ordering = 'replay'
