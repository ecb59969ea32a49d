WITH RECURSIVE clipping AS (
    SELECT trade_date, symbol, 0 AS rounds, count(*) AS all_ticks, list(volume) AS kept, sum(volume) AS total
    FROM usable_ticks WHERE volume > 0 GROUP BY trade_date, symbol
    UNION ALL
    SELECT trade_date, symbol, rounds + 1, all_ticks, remaining, list_sum(remaining)
    FROM (SELECT *, list_filter(kept, lambda v: v::HUGEINT * size < 5 * total) AS remaining
          FROM (SELECT *, len(kept) AS size FROM clipping))
    WHERE len(remaining) < size
)
SELECT trade_date, symbol, rounds, len(kept) AS kept_ticks, all_ticks - len(kept) AS removed_ticks,
       total / len(kept) AS baseline_volume, list_max(kept) AS max_kept_volume
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY trade_date, symbol)
