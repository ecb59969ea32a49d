SELECT s.tick_id, s.symbol, s.event_ts, s.prev_units / 10000 AS prev_price, s.price::DOUBLE AS price,
       count(f.tick_id) AS follow_ticks, coalesce(sum(f.volume), 0)::BIGINT AS follow_volume,
       last(f.price ORDER BY f.event_us, f.tick_id)::DOUBLE AS end_price,
       min(f.event_us - s.event_us) FILTER (abs(f.units - s.prev_units) * 50 < s.prev_units) AS reverted_after_us
FROM (SELECT * FROM price_steps WHERE prev_units > 0 AND abs(units - prev_units) * 50 >= prev_units) s
LEFT JOIN usable_ticks f
    ON f.symbol = s.symbol AND f.event_us > s.event_us AND f.event_us <= s.event_us + 60000000
GROUP BY 1, 2, 3, 4, 5
