SELECT message_id, received_at, reject_reason, payload
FROM checked_messages
WHERE reject_reason IS NOT NULL
