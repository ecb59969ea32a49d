SELECT tick_id, symbol, event_ts, volume AS curr_volume, floor(prior_avg + 1e-9 + 0.5) AS avg_volume,
       floor((volume_ratio + 1e-9) * 100 + 0.5) / 100 AS volume_ratio, 5::DOUBLE AS threshold,
       'MEDIUM' AS severity
FROM ticks_in_both_orders
WHERE ordering = 'replay' AND volume_ratio >= 5 - 1e-9
