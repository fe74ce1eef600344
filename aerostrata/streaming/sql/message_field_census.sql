SELECT
    topic,
    field_name,
    CASE
        WHEN value_type = 'VARCHAR' THEN 'string'
        WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(value_type)
    END AS json_type,
    count(*) AS messages,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    list_contains(
        ['flight number', 'departure date'] || if(
            topic = 'flight-checkin-topic',
            ['check in date', 'check in time', 'id'],
            ['status', 'new departure date', 'update time']
        ),
        lower(field_name)
    ) AS declared
FROM message_fields
GROUP BY ALL
