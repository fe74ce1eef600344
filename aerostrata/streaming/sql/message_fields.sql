SELECT
    topic,
    msg_partition,
    msg_offset,
    msg_time,
    field.key AS field_name,
    field.type AS value_type,
    json_extract_string(field.value, '$') AS value_text
FROM judged_messages, json_each(document) field
WHERE reason IS NULL
