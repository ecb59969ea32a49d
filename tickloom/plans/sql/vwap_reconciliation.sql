WITH seen AS (
    SELECT symbol, time_bucket(INTERVAL 10 SECOND, ts) AS window_start, count(*) AS n, sum(volume) AS v
    FROM tick_records GROUP BY ALL
), stated AS (
    SELECT symbol, window_start, sum(coalesce(tick_count, 0)) AS n, sum(coalesce(total_volume, 0)) AS v
    FROM vwap_records WHERE window_start IS NOT NULL GROUP BY ALL
)
SELECT symbol, window_start,
       CASE WHEN stated.n IS NULL THEN 'no_vwap' WHEN seen.n IS NULL THEN 'no_ticks'
            WHEN seen.n <> stated.n OR seen.v <> stated.v THEN 'mismatch' END AS finding,
       coalesce(seen.n, 0) AS seen_ticks, coalesce(stated.n, 0)::BIGINT AS stated_ticks,
       coalesce(seen.v, 0)::BIGINT AS seen_volume, coalesce(stated.v, 0)::BIGINT AS stated_volume
FROM seen FULL JOIN stated USING (symbol, window_start)
WHERE finding IS NOT NULL
