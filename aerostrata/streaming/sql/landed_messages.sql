SELECT
    topic,
    msg_partition,
    msg_offset,
    msg_time,
    max(value_text) FILTER (lower(field_name) = 'flight number') AS flight_number,
    max(value_text) FILTER (lower(field_name) = 'departure date') AS departure_date,
    max(value_text) FILTER (lower(field_name) = 'check in date' AND checks_in) AS check_in_date,
    max(value_text) FILTER (lower(field_name) = 'check in time' AND checks_in) AS check_in_time,
    max(value_text) FILTER (lower(field_name) = 'id' AND checks_in) AS id,
    max(value_text) FILTER (lower(field_name) = 'status' AND NOT checks_in) AS status,
    max(value_text) FILTER (lower(field_name) = 'new departure date' AND NOT checks_in)
        AS new_departure_date,
    max(value_text) FILTER (lower(field_name) = 'update time' AND NOT checks_in) AS update_time
FROM (SELECT *, topic = 'flight-checkin-topic' AS checks_in
    FROM judged_messages WHERE reason IS NULL)
LEFT JOIN message_fields USING (topic, msg_partition, msg_offset, msg_time)
GROUP BY ALL
