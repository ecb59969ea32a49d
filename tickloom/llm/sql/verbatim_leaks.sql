-- States the report only for a corpus whose leaks are whole items in their own order.
WITH spelled AS (
    SELECT doc_id, regexp_replace(' ' || lower(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS tokens FROM documents
), items AS (
    SELECT regexp_replace(' ' || lower(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS tokens FROM benchmark
)
SELECT doc_id, EXISTS (SELECT 1 FROM items WHERE contains(spelled.tokens, items.tokens)) AS contaminated
FROM spelled
