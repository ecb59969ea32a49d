SELECT *, usd_field(price) AS price_usd
FROM result_records
WHERE topic = 'enriched-ticks' AND is_valid
