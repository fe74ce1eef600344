SELECT
    topic,
    msg_partition,
    count(*) AS records,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS missing_offsets,
    count(payload) - count(DISTINCT payload) AS repeated_payloads,
    max(msg_time) AS last_sent
FROM flight_messages
GROUP BY topic, msg_partition
