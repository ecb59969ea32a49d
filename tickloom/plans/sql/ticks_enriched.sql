WITH sides AS (
    SELECT *, (coalesce(bid, price)::DECIMAL(30, 4) * 10000)::HUGEINT AS low_side,
              (coalesce(ask, price)::DECIMAL(30, 4) * 10000)::HUGEINT AS high_side
    FROM usable_ticks
)
SELECT tick_id, symbol, event_ts, price::DOUBLE AS price, volume, bid::DOUBLE AS bid,
       ask::DOUBLE AS ask, spread::DOUBLE AS spread, source,
       rounded(low_side + high_side; 20000; 4) AS mid_price,
       if(low_side + high_side > 0,
          rounded((high_side - low_side) * 20000; low_side + high_side; 4), 0) AS spread_bps,
       'enriched_tick' AS record_type
FROM sides
