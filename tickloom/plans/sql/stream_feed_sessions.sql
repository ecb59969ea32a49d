WITH numbered AS (
    SELECT *,
           sum(if(gap_us > 10000000, 1, 0)) OVER (PARTITION BY symbol ORDER BY event_us, tick_id) AS session_no
    FROM price_steps
)
SELECT symbol, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS tick_count,
       sum(volume)::BIGINT AS total_volume, max(gap_us) FILTER (gap_us > 10000000) AS idle_before_us
FROM numbered
GROUP BY symbol, session_no
