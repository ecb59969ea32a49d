SELECT tick_id, 'PRICE_SPIKE' AS alert_type, symbol, event_ts,
       if(abs(units - prev_units) * 25 >= prev_units, 'HIGH', 'MEDIUM') AS severity, 2::DOUBLE AS threshold,
       prev_units / 10000 AS prev_price, price::DOUBLE AS curr_price,
       rounded(abs(units - prev_units) * 100; prev_units; 4) AS pct_change,
       NULL::BIGINT AS curr_volume, NULL::DOUBLE AS avg_volume, NULL::DOUBLE AS volume_ratio
FROM ticks_in_both_orders
WHERE ordering = 'live' AND is_price_spike
UNION ALL
SELECT tick_id, 'VOLUME_SPIKE', symbol, event_ts, 'MEDIUM', 5, NULL, NULL, NULL,
       volume, floor(prior_avg + 1e-9 + 0.5), floor((volume_ratio + 1e-9) * 100 + 0.5) / 100
FROM ticks_in_both_orders
WHERE ordering = 'live' AND volume_ratio >= 5 - 1e-9
