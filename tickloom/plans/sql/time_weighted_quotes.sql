WITH weighted AS (
    SELECT *,
           least(10000000, lead(event_us) OVER (PARTITION BY trade_date, symbol
                                                ORDER BY event_us, tick_id) - event_us) AS weight,
           bid > 0 AND ask >= bid AS is_sound
    FROM usable_ticks WHERE price > 0
)
SELECT trade_date, symbol, sum(weight)::BIGINT AS covered_us, sum(units * weight) / sum(weight) / 10000 AS twap,
       sum((ask - bid)::DOUBLE / (ask::DOUBLE + bid::DOUBLE) * 20000 * weight) FILTER (is_sound)
       / nullif(sum(weight) FILTER (is_sound), 0) AS tw_spread_bps
FROM weighted
GROUP BY trade_date, symbol
