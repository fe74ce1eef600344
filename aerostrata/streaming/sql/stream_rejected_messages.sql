SELECT topic, msg_partition, msg_offset, msg_time, reason, octet_length(payload) AS payload_bytes
FROM judged_messages
WHERE reason IS NOT NULL
