WITH members AS (
    SELECT message_id, received_at::DATE AS arrival_date, member.key AS field_name,
           arg_max(member.type, member.id) AS kind
    FROM checked_messages, json_each(doc) AS member
    GROUP BY ALL
), counted AS (
    SELECT arrival_date, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS message_count
    FROM members GROUP BY ALL
)
SELECT *,
       field_name IN ('symbol', 'timestamp', 'price', 'volume', 'bid', 'ask', 'spread', 'source') AS is_known,
       arrival_date = min(arrival_date) OVER (PARTITION BY field_name, json_type) AS is_new
FROM counted
