WITH checked AS (
    SELECT *, bool_or(doc IS NULL) OVER (PARTITION BY topic ORDER BY received_at, record_id) AS is_held
    FROM result_records
)
SELECT topic, count(*) FILTER (NOT is_held) AS landed_count,
       first(record_id ORDER BY received_at, record_id) FILTER (is_held) AS failed_record_id,
       first(payload ORDER BY received_at, record_id) FILTER (is_held) AS failed_payload,
       count(*) FILTER (is_held) AS pending_count
FROM checked
GROUP BY topic
