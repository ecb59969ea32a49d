SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_date, coalesce(source, 'unknown') AS source,
       count(*) AS tick_count,
       count(*) FILTER (symbol IS NULL OR symbol = '' OR event_ts IS NULL
                        OR price IS NULL OR volume IS NULL) AS missing_required,
       count(*) FILTER (price < 0 OR volume < 0) AS negative_values,
       count(*) FILTER (price = 0) AS zero_prices,
       count(*) FILTER (volume = 0) AS zero_volumes,
       count(*) FILTER (bid IS NULL OR ask IS NULL) AS missing_quotes,
       count(*) FILTER (bid >= ask) AS crossed_or_locked,
       count(*) FILTER (abs(spread::DECIMAL(30, 4) - ask + bid) > 0.0001) AS spread_mismatches,
       count(*) FILTER (symbol <> '' AND symbol NOT IN (SELECT symbol FROM listed_symbols)) AS unlisted
FROM raw_ticks
GROUP BY 1, 2
