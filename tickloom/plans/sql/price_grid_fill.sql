SELECT symbol, make_timestamp((bar + age) * 10000000) AS window_start,
       arg_min(close_units, age) / 10000 AS close_price,
       sum(if(age = 0, total_volume, 0))::BIGINT AS total_volume,
       sum(if(age = 0, tick_count, 0))::BIGINT AS tick_count,
       (min(age) * 10)::INT AS stale_seconds
FROM (SELECT *, unnest(range(7)) AS age FROM closing_bars)
GROUP BY 1, 2
