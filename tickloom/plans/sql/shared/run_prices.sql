-- The entries of each run's last saved price list.
SELECT deployment_id, run_id, entry.symbol AS symbol,
       if(regexp_full_match(entry.price, '-?[0-9]+(\.[0-9]+)?'),
          try_cast(entry.price AS DOUBLE), NULL) AS last_price,
       saved_at
FROM (SELECT *, unnest(last_prices) AS entry, generate_subscripts(last_prices, 1) AS place FROM run_records)
WHERE entry.symbol IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY deployment_id, run_id, entry.symbol)
