SELECT tick_id, symbol, event_ts, price::DOUBLE AS price, prev_units / 10000 AS prev_price,
       rounded(abs(units - prev_units) * 100; prev_units; 4) AS pct_change,
       sign(units - prev_units)::INT AS direction, gap_us
FROM price_steps
