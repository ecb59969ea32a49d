WITH sent AS (
    SELECT *, 1 + (received_at >= '2025-03-10')::INT + (received_at >= '2025-03-17')::INT
                + (received_at >= '2025-03-24')::INT AS sent_in
    FROM usable_ticks
), polls AS (
    SELECT poll::INT AS poll, coalesce(max(sent_in), 0)::BIGINT AS tick_count, count(sent_in) AS published_count
    FROM range(6) AS numbers(poll) LEFT JOIN sent ON sent_in <= poll GROUP BY ALL
), offers AS (
    SELECT symbol, price, event_us, tick_id, sent_in FROM sent
    UNION ALL SELECT symbol, last_price, epoch_us(updated_at), NULL, 0 FROM price_state
)
SELECT poll, symbol, CASE poll WHEN 0 THEN 'STARTING' WHEN 5 THEN 'COMPLETED' ELSE 'RUNNING' END AS run_state,
       tick_count, tick_count::DOUBLE * 25 AS progress_pct, published_count,
       last(price ORDER BY event_us, tick_id NULLS FIRST) AS last_price
FROM polls JOIN offers ON sent_in <= poll
GROUP BY poll, symbol, tick_count, published_count
