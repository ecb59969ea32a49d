WITH days AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_date, count(*) AS message_count,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM tick_messages GROUP BY 1
)
SELECT *, max(arrival_date) OVER () - arrival_date > 30 AS expired,
       if(expired, 0, message_count) AS stored_count
FROM days
