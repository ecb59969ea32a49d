SELECT table_name, trade_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM curated_rows
WHERE trade_date BETWEEN DATE '2024-12-26' AND DATE '2025-01-06'
GROUP BY ALL
