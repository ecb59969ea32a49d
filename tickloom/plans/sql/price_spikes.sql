SELECT tick_id, symbol, event_ts, prev_units / 10000 AS prev_price, price::DOUBLE AS curr_price,
       rounded(abs(units - prev_units) * 100; prev_units; 4) AS pct_change, 2::DOUBLE AS threshold,
       if(abs(units - prev_units) * 25 >= prev_units, 'HIGH', 'MEDIUM') AS severity
FROM price_steps
WHERE prev_units > 0 AND abs(units - prev_units) * 50 >= prev_units
