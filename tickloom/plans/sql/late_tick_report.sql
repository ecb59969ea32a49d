WITH fronts AS (
    SELECT *,
           max(event_us) OVER (ORDER BY received_at, tick_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM usable_ticks
)
SELECT trade_date, symbol, count(*) AS tick_count, count(*) FILTER (front > event_us) AS out_of_order,
       count(*) FILTER (front - event_us > 5000000) AS beyond_watermark,
       count(*) FILTER (front >= bar * 10000000 + 15000000) AS window_closed,
       greatest(max(front - event_us), 0) AS max_lateness_us
FROM fronts
GROUP BY trade_date, symbol
